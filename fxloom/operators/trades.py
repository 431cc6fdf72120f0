"""Reports on the deals of the backtest: ledger, limits, thresholds, stop losses, risk and luck.

A deal is a position of one lot, opened in an observed currency-hour whose forecast
differs from the close. All reports start from the positions, which hold at most one
row per currency and hour, so windows over a currency stay as small as its history in hours.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.clock import HOUR_US, add_hours, hour_start, hours_between
from fxloom.functions.picks import key_rate, time_rate_key
from fxloom.functions.snapshot import stored_rate
from fxloom.operators import deals
from fxloom.operators.deals import AMOUNT, LOT
from fxloom.operators.series import valid_ticks
from fxloom.operators.snapshots import priced_entries

TOTAL = "decimal(32,8)"
THRESHOLDS = ("0", "0.001", "0.002", "0.005", "0.01", "0.02")


def with_next_close(positions: DataFrame) -> DataFrame:
    """``positions`` plus ``next_rate``, the currency's close exactly one hour later, if there is one."""
    line = Window.partitionBy("currency").orderBy("date_hour")
    is_next = hours_between(F.lead("date_hour").over(line), F.col("date_hour")) == 1
    return positions.withColumn("next_rate", F.when(is_next, F.lead("rate_fact").over(line)))


def deal_ledger(positions: DataFrame) -> DataFrame:
    """Every deal from opening to unwinding in the currency's next known close, however much later."""
    # Backwards in time, the last known close before a row is the next one after it.
    later = Window.partitionBy("currency").orderBy(F.desc("date_hour")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("rate_fact").isNotNull(), F.struct("date_hour", "rate_fact"))
    rows = positions.withColumn("_close", F.last(known, ignorenulls=True).over(later)).where("amount_cur != 0")
    return rows.select(
        "currency", F.col("date_hour").alias("opened"), F.col("amount_cur").alias("position"),
        F.col("rate_fact").alias("open_rate"), F.col("_close.date_hour").alias("closed"),
        F.col("_close.rate_fact").alias("close_rate"),
        hours_between(F.col("_close.date_hour"), F.col("date_hour")).cast("int").alias("hours_held"),
        (F.col("amount_cur") * (F.col("_close.rate_fact") - F.col("rate_fact"))).cast(AMOUNT).alias("profit"))


def position_exposure_limits(positions: DataFrame, limits: DataFrame) -> DataFrame:
    """Positions worth more than their currency's limit, the smallest one where there are several."""
    lowest = (limits.where(F.col("currency").isNotNull() & F.col("max_value").isNotNull())
              .groupBy("currency").agg(F.min("max_value").alias("max_value")))
    value = F.abs("amount_base")
    return (positions.where("amount_cur != 0").join(lowest, "currency").where(value > F.col("max_value"))
            .select("date_hour", "currency", F.col("amount_cur").alias("position"), value.alias("value"), "max_value",
                    (value - F.col("max_value")).cast("decimal(23,8)").alias("excess")))


def trade_threshold_sweep(positions: DataFrame, thresholds: Iterable[str | Decimal] = THRESHOLDS,
                          lot: int = LOT) -> DataFrame:
    """Deals, turnover and profit per currency if only forecast moves of a minimum relative size are traded.

    All thresholds are added up in one pass, so rows are never multiplied by them.
    """
    move = F.abs(F.col("rate_future") - F.col("rate_fact"))
    profit = F.coalesce(F.col("amount_cur") * (F.col("next_rate") - F.col("rate_fact")), F.lit(0))
    sums, parts = [], []
    for k, threshold in enumerate(sorted({Decimal(t) for t in thresholds})):
        size = F.lit(threshold).cast("decimal(6,4)")
        trades = (F.col("amount_cur") != 0) & (move >= size * F.abs("rate_fact"))
        sums += [F.count_if(trades).alias(f"n{k}"),
                 F.sum(F.when(trades, F.abs("rate_fact") * lot).otherwise(0)).cast(TOTAL).alias(f"turnover{k}"),
                 F.sum(F.when(trades, profit).otherwise(0)).cast(TOTAL).alias(f"profit{k}")]
        parts.append(F.struct(size.alias("threshold"), F.col(f"n{k}").alias("n_deals"),
                              F.col(f"turnover{k}").alias("turnover"), F.col(f"profit{k}").alias("profit")))
    return (with_next_close(positions).groupBy("currency").agg(*sums)
            .select("currency", F.inline(F.array(*parts))))


def stop_loss_backtest(positions: DataFrame, ticks: DataFrame, stop: str | Decimal = "0.002", lot: int = LOT) -> DataFrame:
    """Every deal with a close one hour later, unwound at the first tick of that hour that loses ``stop`` or more.

    ``stop`` is a share of the opening value.
    """
    opened = with_next_close(positions).where("amount_cur != 0 and next_rate is not null")
    sign = F.signum("amount_cur").cast("int")
    # Each instant matters by its worst rate in either direction, which also merges repeated ticks before the join.
    instants = (valid_ticks(ticks).where(F.col("rate").isNotNull()).groupBy("currency", "datetime")
                .agg(F.min("rate").alias("low"), F.max("rate").alias("high"))
                .withColumn("date_hour", add_hours(hour_start("datetime"), -1)))
    worst = F.when(F.col("amount_cur") > 0, F.col("low")).otherwise(F.col("high"))
    limit = F.lit(Decimal(stop)).cast("decimal(6,4)") * F.abs("rate_fact")
    first = (opened.join(instants, ["currency", "date_hour"]).where(sign * (worst - F.col("rate_fact")) <= -limit)
             .groupBy("currency", "date_hour").agg(F.min(F.struct("datetime", worst.alias("rate"))).alias("_stop")))
    exit_rate = F.coalesce("_stop.rate", "next_rate")
    return opened.join(first, ["currency", "date_hour"], "left").select(
        "currency", "date_hour", F.col("amount_cur").alias("position"), "rate_fact",
        F.col("_stop.datetime").alias("stopped_at"), exit_rate.alias("exit_rate"),
        (F.col("amount_cur") * (exit_rate - F.col("rate_fact"))).cast(AMOUNT).alias("profit"),
        (F.col("amount_cur") * (F.col("next_rate") - F.col("rate_fact"))).cast(AMOUNT).alias("profit_held"))


def portfolio_value_at_risk(positions: DataFrame, window: int = 720, block: int = 168) -> DataFrame:
    """Losses that 95 % and 99 % of the past ``window`` hours' rate moves would not have exceeded, per hour.

    The moves of every hour in the window are replayed on the positions of an hour. Hours
    are worked on in blocks of ``block``; each gets its positions and the moves of its hours
    and of the window before them, so a task holds a bounded stretch of time whatever the
    length of the history. Moves are copied to about ``window / block`` blocks.
    """
    line = Window.partitionBy("currency").orderBy("date_hour")
    before = F.when(hours_between(F.col("date_hour"), F.lag("date_hour").over(line)) == 1, F.lag("rate_fact").over(line))
    move = F.when((F.col("rate_fact") > 0) & (before > 0), F.col("rate_fact").cast("double") / before.cast("double") - 1)
    hour = F.unix_micros("date_hour") / HOUR_US
    rows = positions.select("currency", hour.cast("long").alias("hour"), move.alias("move"), F.when(
        F.col("amount_cur") != 0, (F.col("amount_cur") * F.col("rate_fact")).cast("double")).alias("value"))
    # Moves go to every block whose hours look back on them, positions to their own block.
    own = F.floor(F.col("hour") / block)
    dealt = rows.select("*", F.explode(F.sequence(own, F.floor((F.col("hour") + window - 1) / block))).alias("block"))
    dealt = dealt.withColumn("value", F.when(F.col("block") == own, F.col("value"))).where(
        "value is not null or move is not null")

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        # Hours by currencies; a missing position or move is NaN.
        table = rows.pivot(index="hour", columns="currency", values=["value", "move"])
        hours, values, moves = table.index.to_numpy(), table["value"].to_numpy(float), table["move"].to_numpy(float)
        held = ~np.isnan(values).all(axis=1)
        losses = -(np.nan_to_num(values[held]) @ np.nan_to_num(moves).T)
        touched = (~np.isnan(values[held])).astype(np.float32) @ (~np.isnan(moves)).astype(np.float32).T > 0
        out = []
        for hour, loss, some in zip(hours[held], losses, touched):
            scenarios = np.sort(loss[some & (hours > hour - window) & (hours <= hour)])
            n = len(scenarios)
            # The k-th smallest loss is not exceeded by k scenarios; whole numbers keep the border exact.
            out.append((hour, n, *(scenarios[-(-share * n // 100) - 1] if n else None for share in (95, 99))))
        return pd.DataFrame(out, columns=["hour", "n_scenarios", "var_95", "var_99"])

    found = dealt.groupBy("block").applyInPandas(replay, "hour long, n_scenarios long, var_95 double, var_99 double")
    return found.select(F.timestamp_micros(F.col("hour") * HOUR_US).alias("date_hour"), "n_scenarios", "var_95", "var_99")


def profit_luck_test(positions: DataFrame) -> DataFrame:
    """How many other time shifts of a currency's positions would have earned at least as much.

    Each currency's hours with a close one hour later form a circle, and its positions are
    replayed at every shift. Rates count in whole units of their last place, so comparisons are exact.
    """
    steps = with_next_close(positions).where("rate_fact is not null and next_rate is not null").select(
        "currency", "date_hour", F.signum("amount_cur").cast("long").alias("side"), "amount_cur",
        ((F.col("next_rate") - F.col("rate_fact")) * F.lit(10**8)).cast("long").alias("move"))

    def shifted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date_hour")
        side, move = rows["side"].to_numpy(), rows["move"].to_numpy()
        sums = np.correlate(np.r_[side, side[:-1]], move, "valid")
        return pd.DataFrame({"currency": rows["currency"].iloc[:1], "n_hours": len(rows),
                             "n_as_good": int((sums[1:] >= sums[0]).sum())})

    tested = steps.groupBy("currency").applyInPandas(shifted, "currency string, n_hours bigint, n_as_good bigint")
    earned = steps.groupBy("currency").agg(F.sum(
        F.col("amount_cur") * F.col("move") * F.lit(Decimal("0.00000001"))).cast(TOTAL).alias("profit"))
    return tested.join(earned, "currency").select(
        "currency", "n_hours", "profit", "n_as_good", ((F.col("n_as_good") + 1) / F.col("n_hours")).alias("p_value"))


def closes_known_in_time(messages: DataFrame, dim: DataFrame) -> DataFrame:
    """Hourly closes of the topic's ticks: ``rate`` as known today, ``known_rate`` as known when the hour ended.

    ``was_known`` is false where no tick of the hour had been published by then.
    """
    entries = priced_entries(messages, dim).where(F.col("reason").isNull())
    hour = hour_start("snapshot_time")
    key = time_rate_key(F.col("snapshot_time"), stored_rate(F.col("rate_double")))
    in_time = F.col("timestamp") < add_hours(hour, 1)
    return (entries.groupBy("currency", hour.alias("date_hour"))
            .agg(F.max(key).alias("_all"), F.max(F.when(in_time, key)).alias("_known"))
            .select("date_hour", "currency", key_rate(F.col("_all")).alias("rate"),
                    key_rate(F.col("_known")).alias("known_rate"), F.col("_known").isNotNull().alias("was_known")))


def hindsight_backtest(closes: DataFrame, forecasts: DataFrame, lot: int = LOT) -> DataFrame:
    """Profit per currency over all closes beside that over the closes known in time.

    ``closes`` comes from ``closes_known_in_time`` and should be stored, as it is read twice.
    """
    def earned(rows: DataFrame, n: str, profit: str) -> DataFrame:
        legs = deals.legs_from_closes(rows, forecasts, lot)
        total = F.sum(F.coalesce(F.col("prev_out_base") + F.col("prev_in_base"), F.lit(0))).cast(TOTAL)
        return legs.groupBy("currency").agg(F.count("*").alias(n), total.alias(profit))

    final = earned(closes.select("date_hour", "currency", "rate"), "n_hours", "profit")
    known = earned(closes.where("was_known").select("date_hour", "currency", F.col("known_rate").alias("rate")),
                   "n_hours_known", "profit_known")
    restated = closes.groupBy("currency").agg(
        F.count_if(F.col("was_known") & ~F.col("rate").eqNullSafe(F.col("known_rate"))).alias("n_restated"))
    none = F.lit(0).cast(TOTAL)
    return (final.join(known, "currency", "left").join(restated, "currency")
            .select("currency", "n_hours", F.coalesce("n_hours_known", F.lit(0)).alias("n_hours_known"), "n_restated",
                    "profit", F.coalesce("profit_known", none).alias("profit_known"),
                    (F.col("profit") - F.coalesce("profit_known", none)).cast("decimal(33,8)").alias("hindsight")))
