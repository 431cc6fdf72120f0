from collections import Counter

from pyspark.sql import functions as F

from fxloom.operators import deals as deal_ops
from fxloom.operators import reports, series
from fxloom.sources.tables import RateTables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_backtest_does_not_depend_on_row_order_or_partitioning(spark, odd):
    t = RateTables(spark, odd)
    base = rows(deal_ops.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim))
    shuffled = t.rate_ticks.orderBy(F.rand(11)).repartition(7)
    forecasts = t.rate_forecasts.orderBy(F.rand(5)).repartition(3)
    assert rows(deal_ops.deals(shuffled, forecasts, t.currency_dim)) == base


def test_fill_hours_laws(spark, odd):
    t = RateTables(spark, odd)
    closes = series.hourly_close(t.rate_ticks)
    filled = series.fill_hours(closes)
    per_day = filled.groupBy("currency", F.to_date("date_hour").alias("d")).count()
    assert per_day.where("count != 24").count() == 0
    assert per_day.count() == closes.select("currency", F.to_date("date_hour")).distinct().count()
    kept = closes.join(filled.withColumnRenamed("rate", "filled"), ["currency", "date_hour"])
    assert kept.where(~F.col("rate").eqNullSafe(F.col("filled"))).count() == 0
    assert kept.count() == closes.count()


def test_profit_equals_legs_and_cumulative_total(spark, sf01):
    t = RateTables(spark, sf01)
    legs = deal_ops.deal_legs(t.rate_ticks, t.rate_forecasts)
    deals = deal_ops.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim)
    joined = deals.join(legs.select("currency", "date_hour", "prev_out_base", "prev_in_base"), ["currency", "date_hour"])
    law = (F.col("prev_out_base") + F.col("prev_in_base")).cast("decimal(22,8)")
    assert joined.where(~F.col("profit_fact").eqNullSafe(law)).count() == 0
    cum = reports.cumulative_profit(deals)
    last = cum.groupBy("currency").agg(F.max_by("cumulative", "date_hour").alias("last"))
    total = deals.groupBy("currency").agg(F.coalesce(F.sum("profit_fact"), F.lit(0)).alias("total"))
    assert last.join(total, "currency").where(F.col("last") != F.col("total")).count() == 0


def test_positions_follow_forecast_direction(spark, sf01):
    t = RateTables(spark, sf01)
    pos = deal_ops.open_positions(t.rate_ticks, t.rate_forecasts)
    assert pos.where(F.col("amount_base").isNull()).count() == 0
    assert pos.where((F.col("rate_future") > F.col("rate_fact")) & (F.col("amount_cur") != 1_000_000)).count() == 0
    assert pos.where((F.col("rate_future") < F.col("rate_fact")) & (F.col("amount_cur") != -1_000_000)).count() == 0
    assert pos.where(~(F.col("rate_future") != F.col("rate_fact")).eqNullSafe(F.lit(True))
                     & (F.col("amount_cur") != 0)).count() == 0


def test_fallback_share_adds_up(spark, odd):
    from fxloom.operators import quality

    t = RateTables(spark, odd)
    share = quality.fallback_share(t.rate_ticks, t.daily_rates)
    closes = series.hourly_close(t.rate_ticks)
    days = closes.select("currency", F.to_date("date_hour")).distinct().count()
    totals = share.agg(F.sum("n_observed"), F.sum("n_filled"), F.sum("n_fallback")).first()
    assert totals[0] == closes.count()
    assert totals[0] + totals[1] == 24 * days
    assert totals[2] == series.daily_fallback_hours(t.daily_rates, series.tick_days(t.rate_ticks)).where("currency is not null").count()
