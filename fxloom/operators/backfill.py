"""Daily backfill from landed responses of the history service.

The history service answers one day per request. Its responses are landed as a
table, so one job selects the whole day range, picks one response per day and
turns them into daily rates, instead of one fetch and one write per day.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.clock import day_start
from fxloom.functions.snapshot import quote_reason, rate_from_quote, stored_rate
from fxloom.operators.currencies import tradable_scales
from fxloom.operators.snapshots import decode_payloads


def _as_date(value: date | datetime | str) -> date:
    if isinstance(value, str):
        return date.fromisoformat(value[:10])
    return value.date() if isinstance(value, datetime) else value


def day_range(spark: SparkSession, end_date: date | str, n_days: int) -> DataFrame:
    """``day``: from ``end_date - n_days`` to ``end_date`` inclusive; empty when ``n_days`` is negative."""
    end = _as_date(end_date)
    start = end - timedelta(days=max(n_days, 0))
    days = spark.range(0, n_days + 1 if n_days >= 0 else 0).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    return days


def usable_fetches(history: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is an accepted snapshot, decoded."""
    return decode_payloads(history.where(F.col("status") == 200), "body").where("accepted")


def chosen_fetches(history: DataFrame) -> DataFrame:
    """Per request_date, the usable response fetched last (ties: greater body text)."""
    return (usable_fetches(history)
            .groupBy("request_date")
            .agg(F.max_by(F.struct("fetched_at", "snapshot_time", "rates"), F.struct("fetched_at", "body")).alias("_c"))
            .select("request_date", F.col("_c.fetched_at").alias("fetched_at"),
                    F.col("_c.snapshot_time").alias("snapshot_time"), F.col("_c.rates").alias("rates")))


def backfill_range(spark: SparkSession, history: DataFrame, end_date: date | str, n_days: int) -> DataFrame:
    """``day, n_fetches, chosen_fetched_at`` for every day the backfill covers."""
    days = day_range(spark, end_date, n_days)
    counts = history.groupBy(F.col("request_date").alias("day")).agg(F.count(F.lit(1)).alias("n_fetches"))
    chosen = (usable_fetches(history).groupBy(F.col("request_date").alias("day"))
              .agg(F.max("fetched_at").alias("chosen_fetched_at")))
    return (days.join(counts, "day", "left").join(chosen, "day", "left")
            .select("day", F.coalesce("n_fetches", F.lit(0)).cast("int").alias("n_fetches"), "chosen_fetched_at"))


def backfill_rows(spark: SparkSession, history: DataFrame, dim: DataFrame, daily: DataFrame,
                  end_date: date | str, n_days: int) -> tuple[DataFrame, DataFrame]:
    """(rows to append to the daily table, rejected bodies and quotes) for the day range.

    Day-currency pairs already stored are skipped, so a repeated run appends nothing.
    """
    days = day_range(spark, end_date, n_days).withColumnRenamed("day", "request_date")
    return fetched_rates(history.join(days, "request_date", "left_semi"), dim, daily)


def fetched_rates(history: DataFrame, dim: DataFrame, daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily rates of the chosen fetch of each day, rejected bodies and quotes), without days stored in ``daily``."""
    chosen = chosen_fetches(history)
    entries = chosen.select("request_date", "fetched_at", day_start("snapshot_time").alias("date"),
                            F.explode("rates").alias("code", "quote"))
    priced = entries.join(tradable_scales(dim), F.col("code") == F.col("currency"))
    rate = rate_from_quote(F.col("quote"), F.col("scale"))
    priced = priced.select("request_date", "fetched_at", "date", "currency", "quote", rate.alias("_rate"),
                           quote_reason(F.col("quote"), rate).alias("reason"))
    stored = (daily.where(F.col("date").isNotNull() & F.col("currency").isNotNull())
              .select(day_start("date").alias("date"), "currency").distinct())
    rows = (priced.where(F.col("reason").isNull())
            .join(stored, ["date", "currency"], "left_anti")
            .select("date", "currency", stored_rate(F.col("_rate")).alias("rate")))
    refused_bodies = (decode_payloads(history, "body").where(~F.col("accepted") | (F.col("status") != 200)
                                                              | F.col("status").isNull())
                      .select("request_date", "fetched_at", F.lit(None).cast("string").alias("currency"),
                              F.coalesce(F.when(F.col("status") != 200, F.lit("bad_status")),
                                         F.when(F.col("status").isNull(), F.lit("bad_status")),
                                         F.col("reason")).alias("reason")))
    refused_quotes = priced.where(F.col("reason").isNotNull()).select("request_date", "fetched_at", "currency", "reason")
    return rows, refused_bodies.unionByName(refused_quotes)
