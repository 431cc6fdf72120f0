"""Jobs for the market analytics, data-quality reports and backtest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import analytics, quality, reports
from fxloom.operators import deals as deal_ops
from fxloom.operators.series import hourly_close
from fxloom.sources.tables import RateTables


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return hourly_close(RateTables(spark, root).rate_ticks)


def _deals(spark: SparkSession, root: str, lot: int = deal_ops.LOT) -> DataFrame:
    t = RateTables(spark, root)
    return deal_ops.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim, lot=lot)


# Market analytics on hourly closes.

def hourly_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_returns(_closes(spark, root))


def rolling_volatility(spark: SparkSession, root: str, hours: int = 24, min_returns: int = 12) -> DataFrame:
    return analytics.rolling_volatility(_closes(spark, root), hours, min_returns)


def cross_rates_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return analytics.cross_rates(hourly_close(t.rate_ticks), t.currency_dim)


def return_correlation(spark: SparkSession, root: str, min_hours: int = 30) -> DataFrame:
    return analytics.return_correlation(_closes(spark, root), min_hours)


def rate_outliers(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return analytics.rate_outliers(RateTables(spark, root).rate_ticks, threshold)


def monthly_average_rates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_average_rates(_closes(spark, root))


def hourly_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return analytics.hourly_rate_matrix(hourly_close(t.rate_ticks), t.currency_dim)


def ewma_rates(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    return analytics.ewma_rates(_closes(spark, root), alpha)


def hourly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_ohlc(RateTables(spark, root).rate_ticks)


# Data quality.

def daily_tick_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return quality.daily_tick_reconciliation(t.daily_rates, t.rate_ticks)


def missing_tick_hours(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_tick_hours(RateTables(spark, root).rate_ticks)


def tick_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    return quality.tick_gap_runs(RateTables(spark, root).rate_ticks)


def stale_quotes(spark: SparkSession, root: str, min_hours: int = 24) -> DataFrame:
    return quality.stale_quotes(RateTables(spark, root).rate_ticks, min_hours)


def duplicate_ticks_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_ticks_report(RateTables(spark, root).rate_ticks)


def daily_rate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_rate_conflicts(RateTables(spark, root).daily_rates)


# Backtest and forecast reports.

def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return reports.forecast_accuracy(_deals(spark, root))


def daily_profit_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_profit_by_currency(_deals(spark, root))


def cumulative_profit(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_profit(_deals(spark, root))


def top_currencies_by_profit(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_currencies_by_profit(_deals(spark, root), k)


def monthly_trading_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trading_summary(_deals(spark, root))


def net_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.net_exposure(_deals(spark, root))


def profit_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.profit_drawdown(_deals(spark, root))


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return reports.forecast_vs_actual(t.rate_forecasts, t.rate_ticks)


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return reports.forecast_coverage(t.rate_forecasts, t.rate_ticks)


def forecast_rerun_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.forecast_rerun_conflicts(RateTables(spark, root).rate_forecasts)


def rate_at_forecast_issue(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return reports.rate_at_forecast_issue(t.rate_forecasts, t.rate_ticks)


def hourly_forecast_alignment(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return reports.hourly_forecast_alignment(t.rate_forecasts, t.rate_ticks)


def approx_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile of each currency's hourly log returns (approximate)."""
    from pyspark.sql import functions as F

    returns = analytics.hourly_returns(_closes(spark, root))
    q = F.percentile_approx("log_return", [0.05, 0.5, 0.95], accuracy)
    return (returns.groupBy("currency").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
            .select("currency", "n_returns", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def forecast_error_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return reports.forecast_error_by_horizon(t.rate_forecasts, t.rate_ticks)


def fallback_share(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return quality.fallback_share(t.rate_ticks, t.daily_rates)
