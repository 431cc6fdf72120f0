"""Jobs that report on the deals of the backtest over the stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import deals, prospects, trades
from fxloom.session import cut_lineage
from fxloom.sources.tables import RateTables


def _positions(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return deals.open_positions(t.rate_ticks, t.rate_forecasts)


def deal_ledger(spark: SparkSession, root: str) -> DataFrame:
    return trades.deal_ledger(_positions(spark, root))


def position_exposure_limits(spark: SparkSession, root: str) -> DataFrame:
    return trades.position_exposure_limits(_positions(spark, root), RateTables(spark, root).exposure_limits)


def trade_threshold_sweep(spark: SparkSession, root: str,
                          thresholds: Iterable[str | Decimal] = trades.THRESHOLDS) -> DataFrame:
    return trades.trade_threshold_sweep(_positions(spark, root), thresholds)


def stop_loss_backtest(spark: SparkSession, root: str, stop: str | Decimal = "0.002") -> DataFrame:
    return trades.stop_loss_backtest(_positions(spark, root), RateTables(spark, root).rate_ticks, stop)


def portfolio_value_at_risk(spark: SparkSession, root: str, window: int = 720) -> DataFrame:
    return trades.portfolio_value_at_risk(_positions(spark, root), window)


def profit_luck_test(spark: SparkSession, root: str) -> DataFrame:
    return trades.profit_luck_test(_positions(spark, root))


def hindsight_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    # The topic is parsed once; its closes are at most one row per currency and hour.
    closes = cut_lineage(trades.closes_known_in_time(t.rate_messages, t.currency_dim))
    return trades.hindsight_backtest(closes, t.rate_forecasts)


def forecast_ranges(spark: SparkSession, root: str, window: timedelta = timedelta(days=30)) -> DataFrame:
    t = RateTables(spark, root)
    return prospects.forecast_ranges(t.rate_forecasts, t.rate_ticks, window)


def deal_success_chance(spark: SparkSession, root: str) -> DataFrame:
    return prospects.deal_success_chance(cut_lineage(_positions(spark, root)))
