"""Hourly series built from ticks, daily rates and forecasts.

"Latest per group" picks are plain aggregations: the maximum of a key that
orders rows by time and, among rows at the same instant, by rate with NULL
lowest (``fxloom.functions.picks``). Spark runs them as hash aggregates with a
partial aggregate before the shuffle, so a hot currency costs one row per hour
and input partition on the wire, whatever its tick count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.clock import add_hours, day_start, hour_start, hours_between
from fxloom.functions.picks import key_rate, time_rate_key

DEC = "decimal(13,8)"


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that have a time and a code; the rest cannot be placed in a series."""
    return ticks.where(F.col("datetime").isNotNull() & F.col("currency").isNotNull())


def valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecasts with an issue time, a code and a target."""
    return forecasts.where(F.col("datetime").isNotNull() & F.col("currency").isNotNull()
                           & F.col("datetime_hour").isNotNull())


def latest_rate(time_col: str = "datetime", rate_col: str = "rate"):
    """Aggregate of the packed key of the latest row (ties: larger rate, NULL last); decode with ``key_rate``."""
    return F.max(time_rate_key(F.col(time_col), F.col(rate_col)))


def hourly_close(ticks: DataFrame) -> DataFrame:
    """``date_hour, currency, rate``: close of every currency-hour holding a tick."""
    return (valid_ticks(ticks)
            .groupBy("currency", hour_start("datetime").alias("date_hour"))
            .agg(latest_rate().alias("_last"))
            .select("date_hour", "currency", key_rate(F.col("_last")).alias("rate")))


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """``currency, target_hour, issued_at, issue_hour, rate``: the forecast that counts per target hour."""
    return (valid_forecasts(forecasts)
            .groupBy("currency", hour_start("datetime_hour").alias("target_hour"))
            .agg(F.max("datetime").alias("issued_at"), latest_rate().alias("_w"))
            .select("currency", "target_hour", "issued_at", hour_start("issued_at").alias("issue_hour"),
                    key_rate(F.col("_w")).alias("rate")))


def forecasts_issued(winners: DataFrame) -> DataFrame:
    """``currency, issue_hour, rate_future, future_target``: per issue hour, the winner with the earliest target."""
    return (winners.groupBy("currency", "issue_hour")
            .agg(F.min(F.struct(F.col("target_hour").alias("t"), F.col("rate").alias("r"))).alias("_f"))
            .select("currency", "issue_hour", F.col("_f.r").alias("rate_future"),
                    F.col("_f.t").alias("future_target")))


def forecast_facts(winners: DataFrame) -> DataFrame:
    """``currency, date_hour, rate_predicted, rate_future, future_target``: per currency and hour, the
    winner targeting the hour and the earliest-target winner issued in it, in one row.

    One pass over the winners: a window marks the earliest target of each issue
    hour, and each winner yields a row for its target hour and, if marked, one
    for its issue hour; one aggregate folds them per currency and hour.
    """
    first_target = F.min("target_hour").over(Window.partitionBy("currency", "issue_hour"))
    as_target = F.struct(F.col("target_hour").alias("date_hour"), F.col("rate").alias("rate_predicted"),
                         F.lit(None).cast(DEC).alias("rate_future"), F.lit(None).cast("timestamp").alias("future_target"))
    as_issue = F.struct(F.col("issue_hour").alias("date_hour"), F.lit(None).cast(DEC).alias("rate_predicted"),
                        F.col("rate").alias("rate_future"), F.col("target_hour").alias("future_target"))
    rows = (winners.withColumn("_first", F.col("target_hour") == first_target)
            .select("currency", F.explode(F.when(F.col("_first"), F.array(as_target, as_issue))
                                          .otherwise(F.array(as_target))).alias("_f"))
            .select("currency", "_f.*"))
    return (rows.groupBy("currency", "date_hour")
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ["rate_predicted", "rate_future", "future_target"]]))


def attach_forecasts(hours: DataFrame, winners: DataFrame) -> DataFrame:
    """Add ``rate_predicted`` (winner for this hour) and ``rate_future``/``future_target``
    (winner issued in this hour with the earliest target) to rows keyed by currency and date_hour.

    Both come from one fact table joined once, so the forecasts are read and
    ranked once per query.
    """
    return hours.join(forecast_facts(winners), ["currency", "date_hour"], "left")


def fill_hours(closes: DataFrame, with_source: bool = False) -> DataFrame:
    """Spread closes over the 24 hours of each observed currency-day.

    A close holds from its hour until the next close of the currency on the same
    UTC day, the day's last one until 23:00, and the first one also back to
    00:00. Only the rows that are kept are generated: each close explodes into
    its own run of hours, so no candidate rows are filtered away.
    """
    day = Window.partitionBy("currency", "_day").orderBy("date_hour")
    runs = (closes.withColumn("_day", day_start("date_hour"))
            .withColumn("_prev", F.lag("date_hour").over(day))
            .withColumn("_next", F.lead("date_hour").over(day)))
    start = F.when(F.col("_prev").isNull(), F.col("_day")).otherwise(F.col("date_hour"))
    stop = F.when(F.col("_next").isNull(), add_hours("_day", 23)).otherwise(add_hours("_next", -1))
    n = hours_between(stop, start)
    extra = [F.col("date_hour").alias("source_hour")] if with_source else []
    return runs.select(
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), n), lambda i: add_hours(start, i))).alias("date_hour"),
        "currency", "rate", *extra)


def tick_days(ticks: DataFrame) -> DataFrame:
    """Distinct UTC days (as midnight timestamps) with at least one tick in any currency."""
    return valid_ticks(ticks).select(day_start("datetime").alias("day")).distinct()


def close_days(closes: DataFrame) -> DataFrame:
    """The same days as ``tick_days``, from the hourly closes of those ticks.

    Every close has an hour, so neither the condition nor the default changes a row. They
    keep Spark from pruning the rate or adding a filter here: this use of the closes then
    equals others in a query, and the ticks are scanned once for all.
    """
    known = closes.where(F.col("date_hour").isNotNull() | F.col("rate").isNotNull())
    return known.select(F.coalesce(day_start("date_hour"), F.timestamp_seconds(F.lit(0))).alias("day")).distinct()


def days_without_ticks(daily: DataFrame, ticks: DataFrame) -> DataFrame:
    """``date``: distinct days of the daily table on which no currency has a tick."""
    days = daily.where(F.col("date").isNotNull()).select(day_start("date").alias("day")).distinct()
    return days.join(tick_days(ticks), "day", "left_anti").select(F.col("day").alias("date"))


def daily_fallback_hours(daily: DataFrame, days: DataFrame, with_source: bool = False) -> DataFrame:
    """``date_hour, currency, rate``: 24 equal hours per daily row on days without any tick.

    ``days`` are the days with ticks (``tick_days`` or ``close_days``), one row per day, so it stays
    small however many ticks there are and Spark can broadcast it.
    """
    rows = daily.where(F.col("date").isNotNull()).withColumn("day", day_start("date"))
    kept = rows.join(days, "day", "left_anti")
    # A daily rate is the day's close, so it is known from the day's last hour.
    extra = [add_hours("day", 23).alias("source_hour")] if with_source else []
    return kept.select(
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long")),
                              lambda i: add_hours(F.col("day"), i))).alias("date_hour"),
        "currency", "rate", *extra)
