"""Reports over the deals backtest and the forecasts: accuracy, profit and coverage.

All per-currency reports aggregate the backtest rows, which number at most one
per currency and hour; running totals use windows over that bounded series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.clock import hour_start, month_start, utc_date
from fxloom.operators.deals import LOT, position
from fxloom.operators.series import attach_forecasts, hourly_close, latest_forecast, valid_forecasts, valid_ticks

TOTAL = "decimal(32,8)"


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def forecast_accuracy(deals: DataFrame) -> DataFrame:
    """Per currency: forecasts with a realized move, direction hits, hit rate, mean absolute error."""
    both = F.col("motion_predicted").isNotNull() & F.col("motion_fact").isNotNull()
    err = F.abs(F.col("rate_predicted").cast("double") - F.col("rate_fact").cast("double"))
    return (deals.groupBy("currency")
            .agg(F.count(F.when(both, F.lit(1))).alias("n_forecasts"),
                 F.count(F.when(both & (F.col("motion_predicted") == F.col("motion_fact")), F.lit(1))).alias("n_hits"),
                 F.avg(err).alias("mae"))
            .select("currency", "n_forecasts", "n_hits",
                    F.when(F.col("n_forecasts") > 0, F.col("n_hits") / F.col("n_forecasts")).alias("hit_rate"), "mae"))


def daily_profit_by_currency(deals: DataFrame) -> DataFrame:
    """Per currency and UTC day: rows, deals made, realized and expected profit."""
    dealt = F.col("rate_future").isNotNull() & F.col("rate_fact").isNotNull() & (F.col("rate_future") != F.col("rate_fact"))
    return (deals.groupBy("currency", utc_date("date_hour").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.count(F.when(dealt, F.lit(1))).alias("n_deals"),
                 _sum0("profit_fact").alias("realized"), _sum0("profit_future").alias("expected")))


def cumulative_profit(deals: DataFrame) -> DataFrame:
    """Running realized profit per currency, hour by hour."""
    w = Window.partitionBy("currency").orderBy("date_hour").rowsBetween(Window.unboundedPreceding, 0)
    return deals.select("currency", "date_hour", "profit_fact",
                        F.coalesce(F.sum("profit_fact").over(w), F.lit(0)).cast(TOTAL).alias("cumulative"))


def top_currencies_by_profit(deals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` currencies with the largest total realized profit (ties by code)."""
    totals = deals.groupBy("currency").agg(_sum0("profit_fact").alias("total_profit"))
    top = totals.orderBy(F.desc("total_profit"), "currency").limit(k)
    w = Window.orderBy(F.desc("total_profit"), "currency")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "currency", "total_profit")


def monthly_trading_summary(deals: DataFrame, lot: int = LOT) -> DataFrame:
    """Per currency and UTC month: buys, sells, idle hours, realized and expected profit."""
    pos = position(F.col("rate_future"), F.col("rate_fact"), lot)
    return (deals.withColumn("_pos", pos)
            .groupBy("currency", month_start("date_hour").alias("month"))
            .agg(F.count(F.when(F.col("_pos") > 0, F.lit(1))).alias("n_buys"),
                 F.count(F.when(F.col("_pos") < 0, F.lit(1))).alias("n_sells"),
                 F.count(F.when(F.col("_pos") == 0, F.lit(1))).alias("n_flat"),
                 _sum0("profit_fact").alias("realized"), _sum0("profit_future").alias("expected")))


def net_exposure(deals: DataFrame, lot: int = LOT) -> DataFrame:
    """Per hour: open long and short lots across currencies and their value in base units."""
    pos = position(F.col("rate_future"), F.col("rate_fact"), lot)
    value = F.lit(lot).cast("decimal(20,0)") * F.col("rate_fact")
    return (deals.withColumn("_pos", pos)
            .groupBy("date_hour")
            .agg(F.count(F.when(F.col("_pos") > 0, F.lit(1))).alias("n_long"),
                 F.count(F.when(F.col("_pos") < 0, F.lit(1))).alias("n_short"),
                 F.coalesce(F.sum(F.when(F.col("_pos") > 0, value)), F.lit(0)).cast(TOTAL).alias("long_value"),
                 F.coalesce(F.sum(F.when(F.col("_pos") < 0, value)), F.lit(0)).cast(TOTAL).alias("short_value")))


def profit_drawdown(deals: DataFrame) -> DataFrame:
    """Per currency: total realized profit, largest fall from the running peak, and when it bottomed."""
    w = Window.partitionBy("currency").orderBy("date_hour").rowsBetween(Window.unboundedPreceding, 0)
    cum = deals.select("currency", "date_hour",
                       F.sum(F.coalesce("profit_fact", F.lit(0)).cast(TOTAL)).over(w).alias("_cum"))
    dd = cum.select("currency", "date_hour", "_cum",
                    (F.greatest(F.max("_cum").over(w), F.lit(0).cast(TOTAL)) - F.col("_cum")).alias("_dd"))
    return (dd.groupBy("currency")
            .agg(F.max(F.struct("date_hour", "_cum")).alias("_last"),
                 F.max(F.struct(F.col("_dd"), (-F.unix_micros("date_hour")).alias("_t"), F.col("date_hour"))).alias("_worst"))
            .select("currency", F.col("_last._cum").cast(TOTAL).alias("total_profit"),
                    F.col("_worst._dd").cast(TOTAL).alias("max_drawdown"),
                    F.when(F.col("_worst._dd") > 0, F.col("_worst.date_hour")).alias("trough_hour")))


def forecast_vs_actual(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each winning forecast beside the close later observed in its target hour."""
    winners = latest_forecast(forecasts).select("currency", "target_hour", F.col("rate").alias("forecast"))
    closes = hourly_close(ticks).select("currency", F.col("date_hour").alias("target_hour"), F.col("rate").alias("actual"))
    out = winners.join(closes, ["currency", "target_hour"], "left")
    err = F.col("forecast") - F.col("actual")
    return out.select("currency", "target_hour", "forecast", "actual", err.alias("error"),
                      F.when(F.col("actual") != 0, F.abs(err).cast("double") / F.col("actual").cast("double"))
                      .alias("abs_pct_error"))


def forecast_coverage(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per currency and UTC day: hours with ticks and how many of them had a forecast."""
    hours = valid_ticks(ticks).select("currency", hour_start("datetime").alias("date_hour")).distinct()
    targets = latest_forecast(forecasts).select("currency", F.col("target_hour").alias("date_hour"),
                                                F.lit(True).alias("_f"))
    return (hours.join(targets, ["currency", "date_hour"], "left")
            .groupBy("currency", utc_date("date_hour").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_close_hours"), F.count("_f").alias("n_forecast_hours"))
            .withColumn("coverage", F.col("n_forecast_hours") / F.col("n_close_hours")))


def forecast_rerun_conflicts(forecasts: DataFrame) -> DataFrame:
    """Target hours forecast more than once, with how far the forecasts disagree."""
    rows = valid_forecasts(forecasts)
    return (rows.groupBy("currency", hour_start("datetime_hour").alias("target_hour"))
            .agg(F.count(F.lit(1)).alias("n_forecasts"),
                 F.count_distinct(hour_start("datetime")).alias("n_issue_hours"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
            .where(F.col("n_forecasts") >= 2)
            .withColumn("spread", (F.col("max_rate") - F.col("min_rate")).cast("decimal(13,8)")))


def hourly_forecast_alignment(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per observed currency-hour: close, forecast made for it, and the forecast made during it."""
    closes = hourly_close(ticks).withColumnRenamed("rate", "close")
    return (attach_forecasts(closes, latest_forecast(forecasts))
            .select("date_hour", "currency", "close", "rate_predicted", "rate_future", "future_target"))


def rate_at_forecast_issue(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of lookup: the last tick of the currency at or before each forecast's issue time.

    Forecasts and tick instants are bucketed by hour. Within a bucket a running
    ``last`` over time (ticks before forecasts at equal times) finds the answer;
    a forecast with no earlier tick in its hour takes the last tick of the
    latest earlier hour with ticks, found on the per-hour summary, which has one
    row per currency-hour. No bucket holds more than one currency-hour of data.
    """
    instants = (ticks.where(F.col("datetime").isNotNull() & F.col("currency").isNotNull() & F.col("rate").isNotNull())
                .groupBy("currency", "datetime").agg(F.max("rate").alias("rate")))
    fc = forecasts.where(F.col("datetime").isNotNull() & F.col("currency").isNotNull())
    tick_rows = instants.select("currency", F.col("datetime").alias("_t"), F.lit(0).alias("_kind"),
                                F.struct(F.col("datetime").alias("tick_time"), F.col("rate").alias("tick_rate")).alias("_tick"),
                                F.lit(None).cast("timestamp").alias("issued_at"),
                                F.lit(None).cast("timestamp").alias("target"),
                                F.lit(None).cast("decimal(13,8)").alias("forecast"))
    fc_rows = fc.select("currency", F.col("datetime").alias("_t"), F.lit(1).alias("_kind"),
                        F.lit(None).cast("struct<tick_time:timestamp,tick_rate:decimal(13,8)>").alias("_tick"),
                        F.col("datetime").alias("issued_at"), F.col("datetime_hour").alias("target"),
                        F.col("rate").alias("forecast"))
    rows = tick_rows.unionByName(fc_rows).withColumn("_bucket", hour_start("_t"))
    w = (Window.partitionBy("currency", "_bucket").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    within = (rows.withColumn("_in", F.last("_tick", ignorenulls=True).over(w)).where(F.col("_kind") == 1))
    # Carry-in per (currency, hour): last tick of the latest earlier hour holding ticks.
    per_hour = (instants.groupBy("currency", hour_start("datetime").alias("_bucket"))
                .agg(F.max(F.struct(F.col("datetime").alias("tick_time"), F.col("rate").alias("tick_rate"))).alias("_last")))
    fc_hours = within.select("currency", "_bucket").distinct()
    hw = Window.partitionBy("currency").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_hour.unionByName(fc_hours.withColumn("_last", F.lit(None).cast(per_hour.schema["_last"].dataType)))
             .groupBy("currency", "_bucket").agg(F.max("_last").alias("_last"))
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(hw))
             .select("currency", "_bucket", "_carry"))
    out = within.join(carry, ["currency", "_bucket"], "left")
    tick = F.coalesce(F.col("_in"), F.col("_carry"))
    return out.select("currency", "issued_at", "target", "forecast", tick.getField("tick_time").alias("tick_time"),
                      tick.getField("tick_rate").alias("tick_rate"))


def forecast_error_by_horizon(forecasts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Accuracy of the stored forecasts by how far ahead they were made.

    Every forecast row with a time, code and target counts (not only winners):
    ``horizon_hours`` = target hour minus issue hour. Per currency and horizon:
    forecasts with an observed close in the target hour, mean absolute error and
    root mean squared error against that close.
    """
    from fxloom.functions.clock import hours_between

    rows = valid_forecasts(forecasts).select(
        "currency", hour_start("datetime_hour").alias("date_hour"), F.col("rate").alias("forecast"),
        hours_between(hour_start("datetime_hour"), hour_start("datetime")).alias("horizon_hours"))
    closes = hourly_close(ticks).withColumnRenamed("rate", "actual")
    err = F.col("forecast").cast("double") - F.col("actual").cast("double")
    return (rows.join(closes, ["currency", "date_hour"])
            .where(F.col("forecast").isNotNull() & F.col("actual").isNotNull())
            .groupBy("currency", "horizon_hours")
            .agg(F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))
