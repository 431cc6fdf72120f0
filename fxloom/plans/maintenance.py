"""Jobs that write tables: backfill, rebuilding the store, merging, compacting and retiring ticks.

Every write keeps to the declared column types. Rows that don't fit go to a reject
table with the reason and never stop the others.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import schemas
from fxloom.functions.clock import as_utc, ts_lit, utc_date
from fxloom.functions.conform import conform
from fxloom.operators import backfill, tick_store
from fxloom.operators.snapshots import quote_outcomes, ticks_from_messages
from fxloom.session import cut_lineage, fresh_dir
from fxloom.sources.sinks import append_table, exists, replace_table, replace_tables
from fxloom.sources.tables import RateTables

DEFAULT_END_DATE = "2024-03-31"
DEFAULT_DAYS = 90
DEFAULT_RETIRE_BEFORE = "2024-03-01T00:00:00Z"


def backfill_range(spark: SparkSession, root: str, end_date: date | str = DEFAULT_END_DATE,
                   n_days: int = DEFAULT_DAYS) -> DataFrame:
    return backfill.backfill_range(spark, RateTables(spark, root).history_responses, end_date, n_days)


def backfill_daily_rates(spark: SparkSession, root: str, end_date: date | str = DEFAULT_END_DATE,
                         n_days: int = DEFAULT_DAYS, daily_table: str | None = None,
                         rejects_table: str | None = None) -> DataFrame:
    """Append the day range's new daily rates to ``daily_table`` and quarantine refusals.

    Returns the appended rows (read back from what was written). Without a
    target the rows go to a new folder under the checkpoint root.
    """
    t = RateTables(spark, root)
    rows, rejects = backfill.backfill_rows(spark, t.history_responses, t.currency_dim, t.daily_rates,
                                           end_date, n_days)
    rows, unfit = conform(rows, schemas.DAILY)
    out = fresh_dir(spark, "daily_backfill")
    rows.write.parquet(out)
    appended = spark.read.parquet(out)
    if daily_table:
        append_table(appended, daily_table)
    unfit = unfit.select("currency", "reason")
    append_table(rejects.unionByName(unfit, allowMissingColumns=True), rejects_table or f"{out}-rejects")
    return appended


def rebuild_rate_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the tick and daily tables anew from the landed topic records and history responses.

    ``store`` is the folder that holds ``rate_ticks``, ``daily_rates`` and ``rejects``
    (a new one by default). It changes as a whole, after all three are written, so a
    failed run leaves the old tables as they were. Returns the rows of both tables with
    their ``table_name``.
    """
    t = RateTables(spark, root)
    # One pass over the topic serves the ticks and their rejects.
    outcomes = cut_lineage(quote_outcomes(t.rate_messages, t.currency_dim))
    ticks, unfit_ticks = conform(outcomes.where(F.col("reason").isNull()).drop("reason"), schemas.TICKS)
    days, refused_days = backfill.fetched_rates(t.history_responses, t.currency_dim,
                                                spark.createDataFrame([], schemas.DAILY))
    days, unfit_days = conform(days, schemas.DAILY)
    rejects = [df.withColumn("table_name", F.lit(name)) for name, df in (
        ("ticks", outcomes.where(F.col("reason").isNotNull())), ("ticks", unfit_ticks),
        ("daily", refused_days), ("daily", unfit_days.withColumnRenamed("date", "datetime")))]
    refused = rejects[0]
    for df in rejects[1:]:
        refused = refused.unionByName(df, allowMissingColumns=True)
    path = store or fresh_dir(spark, "rate_store")
    replace_tables({"rate_ticks": ticks.distinct(), "daily_rates": days.distinct(), "rejects": refused}, path)
    stored = [spark.read.parquet(f"{path}/{name}.parquet").select(
        F.lit(label).alias("table_name"), F.col(time).alias("datetime"), "currency", "rate")
        for name, label, time in (("rate_ticks", "ticks", "datetime"), ("daily_rates", "daily", "date"))]
    return stored[0].unionByName(stored[1])


def merge_ticks_by_day(incoming: DataFrame, table: str) -> None:
    """Add the incoming ticks that a table partitioned by UTC ``day`` lacks.

    Only days with incoming ticks are read, and only days with new ones get another
    file; all other files stay as they are. ``incoming`` should be a stored frame.
    """
    spark = incoming.sparkSession
    # One row per day of history.
    days = [r[0] for r in incoming.select(utc_date("datetime")).distinct().collect()]
    touched = F.col("day").isin([d for d in days if d is not None])
    stored = spark.read.parquet(table).where(touched | F.col("day").isNull() if None in days else touched)
    fresh = tick_store.new_ticks(stored, incoming).withColumn("day", utc_date("datetime"))
    append_table(fresh.repartition("day"), table, partition_by=["day"])


def append_new_ticks(spark: SparkSession, root: str, target: str | None = None,
                     rejects_table: str | None = None) -> DataFrame:
    """Merge ticks normalized from the topic into the tick table without repeating stored rows.

    ``target`` is a table partitioned by UTC day (a new folder by default). The first run
    fills it with the stored ticks; later ones touch only days with new ticks. Returns the
    merged table.
    """
    t = RateTables(spark, root)
    path = target or fresh_dir(spark, "rate_ticks_merged")
    ticks, unfit = conform(ticks_from_messages(t.rate_messages, t.currency_dim), schemas.TICKS)
    incoming = cut_lineage(ticks)
    if rejects_table:
        append_table(unfit, rejects_table)
    if exists(spark, path):
        merge_ticks_by_day(incoming, path)
    else:
        merged = tick_store.merged_ticks(t.rate_ticks, incoming).withColumn("day", utc_date("datetime"))
        replace_table(merged.repartitionByRange("day", "datetime"), path, partition_by=["day"])
    return spark.read.parquet(path).select(*tick_store.KEY)


def retire_old_ticks(spark: SparkSession, root: str, cutoff: datetime | str = DEFAULT_RETIRE_BEFORE,
                     target: str | None = None, archive: str | None = None) -> DataFrame:
    """Move ticks before ``cutoff`` to ``archive``, all but each currency-hour's closing tick.

    Hourly closes, and with them both marts, stay the same. The archive is complete before
    the new table is swapped in at ``target``. Each removal is one ``batch`` of it, named by
    its rows, so a run that is repeated after a failure archives nothing twice.
    """
    ticks = RateTables(spark, root).rate_ticks
    kept, removed = tick_store.retired_ticks(ticks, ts_lit(as_utc(cutoff)))
    removed = cut_lineage(removed)
    path = target or fresh_dir(spark, "rate_ticks_recent")
    n, digest = removed.agg(F.count("*"), F.sum(F.xxhash64(*tick_store.KEY).cast("decimal(38,0)"))).first()
    batch = f"{archive or f'{path}-archive'}/batch={n}x{digest or 0}"
    if n and not exists(spark, batch):
        replace_table(removed, batch)
    replace_table(kept, path)
    return spark.read.parquet(path)


def compact_ticks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the tick table without exact repeats, partitioned by UTC day; swap in when complete."""
    t = RateTables(spark, root)
    path = target or fresh_dir(spark, "rate_ticks_compact")
    replace_table(tick_store.compacted_ticks(t.rate_ticks), path, partition_by=["day"])
    return spark.read.parquet(path).select("day", "datetime", "currency", "rate")
