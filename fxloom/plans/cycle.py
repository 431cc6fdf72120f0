"""The hourly trading cycle as one job.

1. Ingest: normalize the topic records up to ``as_of`` that no cycle in
   ``workspace`` has read (or those since ``since``) and append the ticks that are
   not stored yet. Each cycle leaves the last offset of every topic partition, so
   neither a skipped cycle nor a record that lands late loses anything; one that
   reads only from ``since`` on leaves them as they were. Stored
   ticks are compared only from the earliest new snapshot on.
2. Rebuild the hourly mart at ``as_of`` over the extended ticks.
3. Train the shared tree on it and append the next hour's forecasts.
4. Refresh the deals backtest over the extended ticks and forecasts.

The cycle's own writes go to ``workspace`` (new ticks and new forecasts), so the
stored tables are read, never rewritten; every intermediate result that feeds
more than one step is checkpointed once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.clock import as_utc, from_micros, ts_lit
from fxloom.operators import deals as deal_ops
from fxloom.operators import forecast, tick_store
from fxloom.operators.snapshots import ticks_from_messages
from fxloom.plans.hourly import DEFAULT_AS_OF, VIEW, hourly_rates
from fxloom.session import cut_lineage, fresh_dir
from fxloom.sources.sinks import append_table
from fxloom.sources.tables import RateTables
from fxloom.streaming import changelog


def _unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Records that the cycle with the latest ``published_until`` has not read.

    It read what had landed by then and was published in time. Publish times need not
    follow the offsets, so a record counts as read only if both of its values say so.
    """
    last = positions.groupBy("partition").agg(F.max(F.struct("published_until", "offset")).alias("last")).select(
        "partition", "last.offset", F.unix_micros("last.published_until").alias("until")).collect()
    # One condition per topic partition, as constants, so that the scan skips what was read.
    for row in last:
        messages = messages.where((F.col("partition") != row["partition"]) | (F.col("offset") > row["offset"])
                                  | (F.col("timestamp") > ts_lit(from_micros(row["until"]))))
    return messages


def trading_cycle(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF,
                  since: datetime | str | None = None, workspace: str | None = None,
                  lot: int = deal_ops.LOT) -> DataFrame:
    """Run one cycle at ``as_of``; returns the refreshed deals backtest (also the view ``deals_mart``)."""
    moment = as_utc(as_of)
    ws = workspace or fresh_dir(spark, "trading_cycle")
    t = RateTables(spark, root)
    dim = t.currency_dim

    # One frame, so that the offsets kept at the end are those of the files read here.
    messages = t.rate_messages
    landed = cut_lineage(messages.groupBy("partition").agg(F.max("offset").alias("offset")))
    published = messages.where(F.col("timestamp") <= ts_lit(moment))
    if since is not None:
        published = published.where(F.col("timestamp") > ts_lit(as_utc(since)))
    else:
        published = _unread(published, changelog.read_all(
            spark, f"{ws}/offsets", "partition int, offset bigint, published_until timestamp"))
    incoming = cut_lineage(ticks_from_messages(published, dim))
    earliest = incoming.agg(F.unix_micros(F.min("datetime"))).first()[0]
    # A late record can repeat ticks that an earlier cycle added.
    added = changelog.read_all(spark, f"{ws}/new_ticks", "datetime timestamp, currency string, rate decimal(13,8)")
    stored = t.rate_ticks.select(*tick_store.KEY).unionByName(added.select(*tick_store.KEY))
    if earliest is not None:
        stored = stored.where(F.col("datetime") >= ts_lit(from_micros(earliest)))
    append_table(tick_store.new_ticks(stored, incoming), f"{ws}/new_ticks")
    ticks = t.rate_ticks.select(*tick_store.KEY).unionByName(spark.read.parquet(f"{ws}/new_ticks"))

    mart = cut_lineage(hourly_rates(ticks, t.daily_rates, t.rate_forecasts, dim, moment))
    mart.createOrReplaceTempView(VIEW)

    issued = cut_lineage(forecast.forecast_next_hour(forecast.training_set(mart, dim), dim, moment))
    append_table(issued, f"{ws}/new_forecasts")
    forecasts = t.rate_forecasts.unionByName(spark.read.parquet(f"{ws}/new_forecasts"))

    if since is None:
        append_table(landed.withColumn("published_until", ts_lit(moment)), f"{ws}/offsets")

    result = deal_ops.deals(ticks, forecasts, dim, lot=lot)
    result.createOrReplaceTempView("deals_mart")
    return result
