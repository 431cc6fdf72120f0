"""Jobs over the landed rate topic: parsing, normalizing, quarantine and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators import snapshots
from fxloom.sources.tables import RateTables


def parse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.parse_snapshots(RateTables(spark, root).rate_messages)


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return snapshots.normalize_quotes(t.rate_messages, t.currency_dim)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return snapshots.ingest_rejects(t.rate_messages, t.currency_dim)


def untracked_currency_codes(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return snapshots.untracked_currency_codes(t.rate_messages, t.currency_dim)


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return snapshots.snapshot_completeness(t.rate_messages, t.currency_dim)


def late_messages(spark: SparkSession, root: str, max_delay_seconds: float = 60.0) -> DataFrame:
    return snapshots.late_messages(RateTables(spark, root).rate_messages, max_delay_seconds)


def approx_daily_distinct_codes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC snapshot day: accepted records (exact) and distinct quoted codes (HyperLogLog++)."""
    from fxloom.functions.clock import utc_date

    records = snapshots.decoded(RateTables(spark, root).rate_messages).where("accepted")
    # One row per entry, or one per record without entries: position 0 (or
    # NULL) marks exactly one row of each record, so one aggregate counts both.
    entries = records.select(utc_date("snapshot_time").alias("day"),
                             F.posexplode_outer(F.map_keys("rates")).alias("pos", "code"))
    return (entries.groupBy("day")
            .agg(F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, F.lit(1))).alias("n_records"),
                 F.approx_count_distinct("code", rsd).alias("approx_codes")))


def approx_publish_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC publish day: median, 90th and 99th percentile of publish delay (seconds)."""
    from fxloom.functions.clock import utc_date

    records = snapshots.decoded(RateTables(spark, root).rate_messages).where("accepted")
    delay = (F.unix_micros("timestamp") - F.unix_micros("snapshot_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"), q.alias("_q"))
            .select("day", "n_records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_unknown_codes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most quoted codes that match no tradable currency.

    Counts are exact: a hash aggregate with map-side combine costs one row per
    code and partition on the wire, which is below any sketch's error bound.
    """
    from fxloom.operators.currencies import tradable_codes

    t = RateTables(spark, root)
    entries = (snapshots.accepted_entries(t.rate_messages)
               .join(tradable_codes(t.currency_dim), F.col("code") == F.col("currency"), "left_anti"))
    counts = entries.groupBy("code").agg(F.count(F.lit(1)).alias("n_entries"))
    return counts.orderBy(F.desc("n_entries"), "code").limit(k)


def publish_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish landed payloads to ``target`` as key/value records, in (partition, offset) order.

    ``target`` is a Kafka topic or a folder (see ``fxloom.sources.topic``), by default a new
    folder under the checkpoint root. Returns the published records.
    """
    from fxloom.session import fresh_dir
    from fxloom.sources import topic

    records = snapshots.snapshot_records(RateTables(spark, root).rate_messages)
    topic.write_records(records, target or fresh_dir(spark, "published_snapshots"))
    return records.orderBy("partition", "offset").select("key", "value")
