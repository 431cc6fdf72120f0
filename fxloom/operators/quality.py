"""Data-quality reports on the stored tables: gaps, stale quotes, repeats and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.clock import add_hours, day_start, hour_start, hours_between, utc_date
from fxloom.functions.picks import key_rate, time_rate_key
from fxloom.operators.series import hourly_close, valid_ticks
from fxloom.operators.tick_store import partitions_for


def tick_hours(ticks: DataFrame) -> DataFrame:
    """Distinct (currency, date_hour) with at least one tick; NULL-rate ticks count."""
    return valid_ticks(ticks).select("currency", hour_start("datetime").alias("date_hour")).distinct()


def tick_gap_runs(ticks: DataFrame) -> DataFrame:
    """``currency, gap_start, gap_end, hours``: maximal runs of hours without ticks inside a currency's span."""
    w = Window.partitionBy("currency").orderBy("date_hour")
    hours = tick_hours(ticks).withColumn("_next", F.lead("date_hour").over(w))
    gap = hours.where(hours_between("_next", "date_hour") > 1)
    return gap.select("currency", add_hours("date_hour", 1).alias("gap_start"), add_hours("_next", -1).alias("gap_end"),
                      (hours_between("_next", "date_hour") - 1).alias("hours"))


def missing_tick_hours(ticks: DataFrame) -> DataFrame:
    """``currency, date_hour``: every hour without a tick between a currency's first and last tick."""
    runs = tick_gap_runs(ticks)
    return runs.select("currency", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("hours") - 1),
                                                         lambda i: add_hours(F.col("gap_start"), i))).alias("date_hour"))


def stale_quotes(ticks: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours with the same non-NULL close."""
    w = Window.partitionBy("currency").orderBy("date_hour")
    closes = hourly_close(ticks).where(F.col("rate").isNotNull())
    # A run starts at the first close, after a missing (or NULL) hour, or when the close changes.
    starts = F.coalesce((F.lag("date_hour").over(w) != add_hours("date_hour", -1))
                        | (F.lag("rate").over(w) != F.col("rate")), F.lit(True))
    marked = closes.select("currency", "date_hour", "rate", starts.alias("_new"))
    runs = marked.withColumn("_run", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("currency", "_run")
            .agg(F.min("date_hour").alias("run_start"), F.max("date_hour").alias("run_end"),
                 F.count(F.lit(1)).alias("hours"), F.first("rate").alias("rate"))
            .where(F.col("hours") >= min_hours)
            .select("currency", "run_start", "run_end", "hours", "rate"))


def duplicate_ticks_report(ticks: DataFrame) -> DataFrame:
    """Per UTC day (NULL for NULL times): rows, repeated rows and instants with conflicting rates.

    One hash partitioning by (datetime, currency) serves both the count per
    distinct row and the count per instant, so the ticks are shuffled once.
    """
    rows = (ticks.repartition(partitions_for(ticks), "datetime", "currency")
            .groupBy("datetime", "currency", "rate").agg(F.count(F.lit(1)).alias("_n")))
    instants = (rows.groupBy("datetime", "currency")
                .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                     F.count("rate").alias("_rates")))
    return (instants.groupBy(utc_date("datetime").alias("day"))
            .agg(F.sum("_rows").alias("n_rows"), (F.sum("_rows") - F.sum("_distinct")).alias("n_repeats"),
                 F.count(F.when(F.col("currency").isNotNull() & (F.col("_rates") >= 2), F.lit(1))).alias("n_conflicts")))


def daily_rate_conflicts(daily: DataFrame) -> DataFrame:
    """Day-currency pairs stored more than once, with the spread of their rates."""
    rows = daily.where(F.col("date").isNotNull() & F.col("currency").isNotNull()).withColumn("day", day_start("date"))
    return (rows.groupBy("day", "currency")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rate").alias("n_rates"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                 F.count(F.when(F.col("date") != F.col("day"), F.lit(1))).alias("off_midnight"))
            .where(F.col("n_rows") >= 2))


def daily_tick_reconciliation(daily: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each distinct stored daily rate beside the last tick of the same currency and UTC day."""
    rates = (daily.where(F.col("date").isNotNull() & F.col("currency").isNotNull() & F.col("rate").isNotNull())
             .select(day_start("date").alias("day"), "currency", F.col("rate").alias("daily_rate")).distinct())
    closes = (valid_ticks(ticks).where(F.col("rate").isNotNull())
              .groupBy("currency", day_start("datetime").alias("day"))
              .agg(F.max(time_rate_key(F.col("datetime"), F.col("rate"))).alias("_c"))
              .select("day", "currency", key_rate(F.col("_c")).alias("close_tick")))
    out = rates.join(closes, ["day", "currency"], "left")
    rel = (F.col("close_tick").cast("double") - F.col("daily_rate").cast("double")) / F.col("daily_rate").cast("double")
    return out.select("day", "currency", "daily_rate", "close_tick",
                      F.when(F.col("close_tick").isNotNull(), rel).alias("rel_diff"))


def fallback_share(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Where each currency's hourly series comes from, per UTC month.

    ``n_observed``: hours with a close of their own; ``n_filled``: hours of
    observed days filled from another hour's close; ``n_fallback``: hours taken
    from daily rates on days without any tick. A long run of filled or
    fallback hours points at a feed outage.
    """
    from fxloom.functions.clock import month_start
    from fxloom.operators.series import close_days, daily_fallback_hours, fill_hours

    closes = hourly_close(ticks)
    own = F.col("date_hour") == F.col("source_hour")
    filled = (fill_hours(closes, with_source=True)
              .select("currency", "date_hour", F.when(own, "observed").otherwise("filled").alias("_kind")))
    fallback = daily_fallback_hours(daily, close_days(closes)).select("currency", "date_hour", F.lit("fallback").alias("_kind"))
    rows = filled.unionByName(fallback).where(F.col("currency").isNotNull())
    return (rows.groupBy("currency", month_start("date_hour").alias("month"))
            .agg(F.count(F.when(F.col("_kind") == "observed", 1)).alias("n_observed"),
                 F.count(F.when(F.col("_kind") == "filled", 1)).alias("n_filled"),
                 F.count(F.when(F.col("_kind") == "fallback", 1)).alias("n_fallback")))
