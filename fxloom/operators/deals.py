"""Backtest of trading on the forecasts: positions, cash legs, motions and profit.

Each observed currency-hour opens one position of ``lot`` foreign units: long
when the forecast issued in that hour is above the close, short when below,
flat otherwise. The next row unwinds it when it is exactly one hour later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.clock import hours_between
from fxloom.operators.currencies import tradable_labels
from fxloom.operators.series import forecasts_issued, hourly_close, latest_forecast

LOT = 1_000_000
AMOUNT = "decimal(22,8)"


def motion(new: Column, old: Column) -> Column:
    """'up', 'down' or 'no motion'; NULL when either side is NULL."""
    return (F.when(new > old, F.lit("up")).when(new < old, F.lit("down"))
            .when(new == old, F.lit("no motion")))


def position(rate_future: Column, rate_fact: Column, lot: int = LOT) -> Column:
    """Foreign amount bought (+lot) or sold (-lot); 0 when equal or unknown."""
    return (F.when(rate_future > rate_fact, F.lit(lot)).when(rate_future < rate_fact, F.lit(-lot))
            .otherwise(F.lit(0)).cast("bigint"))


def open_positions(ticks: DataFrame, forecasts: DataFrame, lot: int = LOT) -> DataFrame:
    """``date_hour, currency, rate_fact, rate_future, amount_cur, amount_base`` per observed currency-hour."""
    return positions_from_closes(hourly_close(ticks), forecasts, lot)


def positions_from_closes(closes: DataFrame, forecasts: DataFrame, lot: int = LOT) -> DataFrame:
    """Positions for hourly closes (``date_hour, currency, rate``) that are already computed."""
    closes = closes.withColumnRenamed("rate", "rate_fact")
    issued = (forecasts_issued(latest_forecast(forecasts))
              .select("currency", F.col("issue_hour").alias("date_hour"), "rate_future"))
    deals = closes.join(issued, ["currency", "date_hour"], "left")
    amount_cur = position(F.col("rate_future"), F.col("rate_fact"), lot)
    return (deals.withColumn("amount_cur", amount_cur)
            .withColumn("amount_base", F.when(F.col("amount_cur") == 0, F.lit(0))
                        .otherwise(-F.col("amount_cur") * F.col("rate_fact")).cast(AMOUNT))
            .select("date_hour", "currency", "rate_fact", "rate_future", "amount_cur", "amount_base"))


def adjacency(compat: bool = False) -> Column:
    """Whether the previous row of the currency is one hour earlier.

    ``compat`` tests only the hour field of the distance, as earlier versions
    of this backtest did, so 25, 49, ... hours also count as one.
    """
    gap = hours_between(F.col("date_hour"), F.col("_prev_hour"))
    return (gap % 24 == 1) if compat else (gap == 1)


def deal_legs(ticks: DataFrame, forecasts: DataFrame, lot: int = LOT, compat: bool = False) -> DataFrame:
    return legs_from_closes(hourly_close(ticks), forecasts, lot, compat)


def legs_from_closes(closes: DataFrame, forecasts: DataFrame, lot: int = LOT, compat: bool = False) -> DataFrame:
    """Positions with the previous row's values where it is adjacent.

    The lag window is partitioned by currency but runs after the hourly close,
    so a partition holds at most one row per hour of the span.
    """
    w = Window.partitionBy("currency").orderBy("date_hour")
    rows = positions_from_closes(closes, forecasts, lot)
    lagged = rows.select(
        "*",
        F.lag("date_hour").over(w).alias("_prev_hour"),
        F.lag("rate_fact").over(w).alias("_prev_rate_fact"),
        F.lag("rate_future").over(w).alias("_prev_rate_future"),
        F.lag("amount_cur").over(w).alias("_prev_amount_cur"),
        F.lag("amount_base").over(w).alias("_prev_amount_base"),
    )
    adjacent = adjacency(compat)
    prev_in_cur = F.when(adjacent, F.col("_prev_amount_cur"))
    return lagged.select(
        "date_hour", "currency", "rate_fact", "rate_future", "amount_cur", "amount_base",
        F.when(adjacent, F.col("_prev_rate_fact")).alias("prev_rate_fact"),
        F.when(adjacent, F.col("_prev_rate_future")).alias("rate_predicted"),
        prev_in_cur.alias("prev_in_cur"),
        F.when(adjacent, F.col("_prev_amount_base")).alias("prev_in_base"),
        (-prev_in_cur).alias("prev_out_cur"),
        (prev_in_cur * F.col("rate_fact")).cast(AMOUNT).alias("prev_out_base"),
    )


def deal_cash_legs(ticks: DataFrame, forecasts: DataFrame, lot: int = LOT) -> DataFrame:
    """Cash legs of each backtest row: last hour's deal in, its unwinding, and the new deal."""
    legs = deal_legs(ticks, forecasts, lot)
    return legs.select("date_hour", "currency", "prev_in_cur", "prev_in_base", "prev_out_cur", "prev_out_base",
                       F.col("amount_cur").alias("next_cur"), F.col("amount_base").alias("next_base"))


DEALS_COLUMNS = ["date_hour", "currency_name", "prev_rate_fact", "rate_predicted", "rate_fact", "rate_future",
                 "motion_predicted", "motion_fact", "motion_future", "profit_predicted", "profit_fact",
                 "profit_future", "currency"]


def deals(ticks: DataFrame, forecasts: DataFrame, dim: DataFrame, lot: int = LOT,
          compat: bool = False) -> DataFrame:
    """The deals backtest: one row per currency and observed hour.

    ``compat=True`` keeps the compatibility rules: gaps of 25, 49, ... hours
    count as adjacent and scale labels keep three characters.
    """
    return deals_from_closes(hourly_close(ticks), forecasts, dim, lot, compat)


def deals_from_closes(closes: DataFrame, forecasts: DataFrame, dim: DataFrame, lot: int = LOT,
                      compat: bool = False) -> DataFrame:
    """The backtest over hourly closes that are already computed (for example, kept live)."""
    legs = legs_from_closes(closes, forecasts, lot, compat)
    labelled = legs.join(tradable_labels(dim, compat), "currency", "left")
    lot_lit = F.lit(lot).cast("decimal(20,0)")
    return labelled.select(
        "date_hour", "currency_name", "prev_rate_fact", "rate_predicted", "rate_fact", "rate_future",
        motion(F.col("rate_predicted"), F.col("prev_rate_fact")).alias("motion_predicted"),
        motion(F.col("rate_fact"), F.col("prev_rate_fact")).alias("motion_fact"),
        motion(F.col("rate_future"), F.col("rate_fact")).alias("motion_future"),
        (F.abs(F.col("rate_predicted") - F.col("prev_rate_fact")) * lot_lit).cast(AMOUNT).alias("profit_predicted"),
        (F.col("prev_out_base") + F.col("prev_in_base")).cast(AMOUNT).alias("profit_fact"),
        (F.abs(F.col("rate_future") - F.col("rate_fact")) * lot_lit).cast(AMOUNT).alias("profit_future"),
        "currency",
    )
