"""Maintenance of the stored tick table: merging new ticks, compacting repeats, thinning out old hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.clock import hour_start, utc_date
from fxloom.functions.picks import key_rate, key_time, time_rate_key

KEY = ["datetime", "currency", "rate"]
#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 1_000_000


def partitions_for(rows: DataFrame) -> int:
    """Partitions for a shuffle of all ``rows``, so that a task's memory stays the same as the table grows.

    Counts the rows; a stored Parquet table knows their number without being read.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def new_ticks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct incoming ticks that no stored row matches (all three columns, NULL equal to NULL)."""
    left = incoming.select(*KEY).distinct()
    right = stored.select(*KEY)
    cond = [left[c].eqNullSafe(right[c]) for c in KEY]
    return left.join(right, cond, "left_anti")


def merged_ticks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every stored row as it is, plus each new distinct tick once."""
    return stored.select(*KEY).unionByName(new_ticks(stored, incoming))


def compacted_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks with their UTC ``day``, range-partitioned by time.

    Range partitioning already clusters equal rows, so the duplicate removal needs
    no second shuffle, and each task holds a contiguous stretch of time, so a write
    partitioned by day makes few files per day. Ticks of one instant, or without a
    time, may be divided by currency and rate.
    """
    rows = ticks.select(utc_date("datetime").alias("day"), *KEY)
    return rows.repartitionByRange(partitions_for(ticks), "day", *KEY).dropDuplicates(["day", *KEY])


def retired_ticks(ticks: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """(ticks that stay, ticks to archive) when only the closing tick of each older currency-hour is kept.

    Ticks from ``cutoff`` on, and those without a time or code, all stay. Together both
    frames hold every row of ``ticks``, repeats included.
    """
    rows = ticks.select(*KEY)
    is_old = F.coalesce((F.col("datetime") < cutoff) & F.col("currency").isNotNull(), F.lit(False))
    hour = hour_start("datetime").alias("_hour")
    # Repeats fall together first, so the rows compared per hour are all different.
    old = rows.where(is_old).groupBy(*KEY).agg(F.count("*").alias("_n")).select(
        "*", hour, time_rate_key(F.col("datetime"), F.col("rate")).alias("_key"))
    closing = old.groupBy("currency", "_hour").agg(F.max("_key").alias("_last"))
    surplus = F.col("_n") - (F.col("_key") == F.col("_last")).cast("int")
    removed = (old.join(closing, ["currency", "_hour"]).where(surplus > 0)
               .select(*KEY, F.explode(F.array_repeat(F.lit(0), surplus.cast("int"))).alias("_copy")).select(*KEY))
    kept = closing.select(key_time(F.col("_last")).alias("datetime"), "currency", key_rate(F.col("_last")).alias("rate"))
    return rows.where(~is_old).unionByName(kept), removed
