"""What past forecasts and deals say about new ones: the range a rate should fall in, and the chance of a profit.

Both look only at what was known in time: the closes of hours that had ended by then.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.clock import HOUR_US
from fxloom.operators.deals import AMOUNT
from fxloom.operators.series import hourly_close, latest_forecast
from fxloom.operators.trades import with_next_close

#: Hours in a week, and from Monday to Thursday, the first day of the epoch.
WEEK, TO_MONDAY = 168, 72


def _whole(rate: Column) -> Column:
    """The rate in units of its last decimal place; exact in a double too."""
    return (rate * 10**8).cast("long")


def forecast_ranges(forecasts: DataFrame, ticks: DataFrame, window: timedelta = timedelta(days=30)) -> DataFrame:
    """Each forecast with the range that 90 % of its currency's past misses would leave it in.

    Past misses are those of forecasts issued earlier whose target hour had ended, at most
    ``window`` before. Rows are dealt by currency and by stretches of ``window``, and misses
    go to every stretch that looks back on them, so a task holds at most three windows of hours.
    """
    span = window // timedelta(microseconds=1)
    closes = hourly_close(ticks).select("currency", F.col("date_hour").alias("target_hour"), F.col("rate").alias("actual"))
    rows = (latest_forecast(forecasts).where(F.col("rate").isNotNull()).withColumnRenamed("rate", "forecast")
            .join(closes, ["currency", "target_hour"], "left"))
    target, own = F.unix_micros("target_hour"), F.floor(F.unix_micros("issued_at") / span)
    later = F.array(F.floor((target + HOUR_US) / span), F.floor((target + span) / span))
    dealt = rows.select(
        "currency", target.alias("target"), F.unix_micros("issued_at").alias("issued"), own.alias("own"),
        _whole(F.col("forecast")).alias("forecast"), _whole(F.col("actual")).alias("actual"),
        F.explode(F.array_distinct(F.when(F.col("actual").isNull(), F.array(own)).otherwise(
            F.array_append(later, own)))).alias("stretch"))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        past = rows[rows.actual.notna()].sort_values("target")
        ended, issued = past.target.to_numpy(), past.issued.to_numpy()
        misses = (past.actual - past.forecast).to_numpy().astype(np.int64)
        asked = rows[rows.own == rows.stretch]
        begin = np.searchsorted(ended, asked.issued - span, "left")
        end = np.searchsorted(ended, asked.issued - HOUR_US, "right")
        found = []
        for now, i, j in zip(asked.issued, begin, end):
            known = np.sort(misses[i:j][issued[i:j] < now])
            n = len(known)
            # The smallest miss that 5 % (95 %) of them do not exceed.
            found.append((n, known[(5 * n + 99) // 100 - 1], known[(95 * n + 99) // 100 - 1]) if n else (0, None, None))
        counts = pd.DataFrame(found, asked.index, ["n_past", "low", "high"]).astype("Int64")
        return pd.concat([asked[["currency", "target", "issued", "forecast", "actual"]], counts], axis=1)

    judged = dealt.groupBy("currency", "stretch").applyInPandas(
        judge, "currency string, target long, issued long, forecast long, actual long, n_past long, low long, high long")

    def rate(whole: Column, kind: str) -> Column:
        return (whole.cast("decimal(20,0)") * F.lit(Decimal("0.00000001"))).cast(kind)

    low, high = F.col("forecast") + F.col("low"), F.col("forecast") + F.col("high")
    return judged.select(
        "currency", F.timestamp_micros("target").alias("target_hour"), F.timestamp_micros("issued").alias("issued_at"),
        rate(F.col("forecast"), "decimal(13,8)").alias("forecast"), "n_past", rate(low, "decimal(15,8)").alias("low"),
        rate(high, "decimal(15,8)").alias("high"), rate(F.col("actual"), "decimal(13,8)").alias("actual"),
        F.col("actual").between(low, high).alias("inside"))


def deal_success_chance(positions: DataFrame, caution: float = 50.0) -> DataFrame:
    """Each deal with the learned chance that it earns, from the deals known before its week began.

    A naive Bayes model per UTC week: every trait of a deal (its currency, direction, the
    size of the forecast move, and whether it follows the last move) shifts the odds by how
    often earning and other deals had it. ``caution`` is how many average deals are added
    to both sides, so that rare traits shift little. All weeks are counted in one pass and
    then added up, so deals are never multiplied by weeks. ``positions`` should be a stored
    frame, because it is read twice.
    """
    line = Window.partitionBy("currency").orderBy("date_hour")
    sign = F.signum("amount_cur").cast("int")
    follows = F.signum(F.col("rate_fact") - F.lag("rate_fact").over(line)).cast("int") * sign
    rows = with_next_close(positions).withColumn("_follows", follows).where("amount_cur != 0")
    move = F.abs((F.col("rate_future") - F.col("rate_fact")).cast("double") / F.col("rate_fact").cast("double"))
    size = F.when((F.col("rate_fact") != 0), F.floor(F.log2(move)))
    traits = [F.lit("any"), F.concat(F.lit("currency "), "currency"), F.concat(F.lit("direction "), sign),
              F.concat(F.lit("size "), size), F.concat(F.lit("follows "), "_follows")]
    hour = (F.unix_micros("date_hour") / HOUR_US).cast("long") + TO_MONDAY
    deals = rows.select(
        "currency", "date_hour", (F.col("amount_cur") * (F.col("next_rate") - F.col("rate_fact"))).cast(AMOUNT).alias("profit"),
        F.floor(hour / WEEK).alias("week"), F.ceil((hour + 2) / WEEK).alias("known_week"),
        F.array_compact(F.array(*traits)).alias("traits"))

    # A deal counts from the first week that starts after its result is known, and asks in its own.
    learned = F.struct(F.col("known_week").alias("week"), F.col("profit").isNotNull().cast("long").alias("n"),
                       F.coalesce(F.col("profit") > 0, F.lit(False)).cast("long").alias("won"))
    asked = F.struct("week", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("won"))
    so_far = Window.partitionBy("trait").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (deals.select("traits", F.inline(F.array(learned, asked)))
              .select(F.explode("traits").alias("trait"), "week", "n", "won")
              .groupBy("trait", "week").agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
              .select("trait", "week", F.sum("n").over(so_far).alias("n"), F.sum("won").over(so_far).alias("won")))
    weeks = counts.where("trait = 'any'").select("week", F.col("n").alias("n_known"), F.col("won").alias("n_won"))

    # How much likelier an earning deal has the trait than another one.
    lost, n_lost = F.col("n") - F.col("won"), F.col("n_known") - F.col("n_won")
    average = caution * F.col("n") / F.col("n_known")
    shift = F.when(F.col("n") > 0, F.log((F.col("won") + average) / (F.col("n_won") + caution))
                   - F.log((lost + average) / (n_lost + caution))).otherwise(0.0)
    shifts = counts.join(weeks, "week").select("trait", "week", "n_known", "n_won", shift.alias("shift"))
    odds = F.log(F.col("n_won") / n_lost) + F.col("shift")
    base = F.when(F.col("n_known") > 0, F.col("n_won") / F.col("n_known"))
    return (deals.select("currency", "date_hour", "profit", "week", F.explode("traits").alias("trait"))
            .join(shifts, ["trait", "week"]).groupBy("currency", "date_hour", "profit", "n_known", "n_won")
            .agg(F.sum("shift").alias("shift"))
            .select("currency", "date_hour", "profit", "n_known", base.alias("base"),
                    F.when((F.col("n_won") > 0) & (n_lost > 0), 1 / (1 + F.exp(-odds))).otherwise(base).alias("chance")))
