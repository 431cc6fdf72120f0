"""The deals backtest as a named view, plus the per-currency reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import schemas
from fxloom.functions.clock import utc_date
from fxloom.functions.conform import conform
from fxloom.operators import deals as deal_ops
from fxloom.operators.snapshots import ticks_from_messages
from fxloom.operators.tick_store import KEY
from fxloom.session import cut_lineage, fresh_dir
from fxloom.sources.sinks import exists, replace_partitions, replace_table
from fxloom.sources.tables import RateTables

VIEW = "deals_mart"
COMPAT_VIEW = "deals_mart_compat"


def deals_mart(spark: SparkSession, root: str, lot: int = deal_ops.LOT, compat: bool = False,
               view: str | None = None) -> DataFrame:
    """Backtest over the stored ticks and forecasts, exposed as a temporary view."""
    t = RateTables(spark, root)
    df = deal_ops.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim, lot=lot, compat=compat)
    df.createOrReplaceTempView(view or (COMPAT_VIEW if compat else VIEW))
    return df


def deals_mart_compat(spark: SparkSession, root: str, lot: int = deal_ops.LOT) -> DataFrame:
    """The backtest under the compatibility rules: 25, 49, ... hour gaps are adjacent; labels keep 3 characters."""
    return deals_mart(spark, root, lot=lot, compat=True)


def open_positions(spark: SparkSession, root: str, lot: int = deal_ops.LOT) -> DataFrame:
    t = RateTables(spark, root)
    return deal_ops.open_positions(t.rate_ticks, t.rate_forecasts, lot)


def deal_cash_legs(spark: SparkSession, root: str, lot: int = deal_ops.LOT) -> DataFrame:
    t = RateTables(spark, root)
    return deal_ops.deal_cash_legs(t.rate_ticks, t.rate_forecasts, lot)


def refresh_deals_mart(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    """Bring the stored backtest up to date with the topic's ticks and return every restated hour.

    ``mart`` is a table partitioned by UTC day (a new folder by default). The first run
    fills it from the stored ticks alone. Only days with a restated hour are written again.
    """
    t = RateTables(spark, root)
    path = mart or fresh_dir(spark, "deals_mart")
    day = utc_date("date_hour").alias("day")
    if not exists(spark, path):
        before = deal_ops.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim)
        replace_table(before.select("*", day).repartition("day"), path, partition_by=["day"])
    # Repeated ticks never change a close, so those that are stored already need no removal.
    incoming, _ = conform(ticks_from_messages(t.rate_messages, t.currency_dim), schemas.TICKS)
    ticks = t.rate_ticks.select(*KEY).unionByName(incoming.select(*KEY))
    # One row per currency and hour, read three times below.
    fresh = cut_lineage(deal_ops.deals(ticks, t.rate_forecasts, t.currency_dim))
    stored = spark.read.schema(fresh.schema).parquet(path).select(
        "currency", "date_hour", F.struct(*fresh.columns).alias("old"))
    restated = cut_lineage(
        fresh.select("currency", "date_hour", F.struct(*fresh.columns).alias("new"))
        .join(stored, ["currency", "date_hour"], "left").where(~F.col("new").eqNullSafe(F.col("old")))
        .select("currency", "date_hour", F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
                F.col("old.rate_fact").alias("old_rate"), F.col("new.rate_fact").alias("new_rate"),
                F.col("old.profit_fact").alias("old_profit"), F.col("new.profit_fact").alias("new_profit")))
    days = restated.select(day).distinct()
    replace_partitions(fresh.select("*", day).join(days, "day", "left_semi").repartition("day"), path, "day")
    return restated
