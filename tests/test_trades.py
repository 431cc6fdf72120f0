"""Laws and small cases of the deal reports; the rows are made up for the test."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxloom import schemas
from fxloom.operators import deals, trades
from fxloom.operators.snapshots import ticks_from_messages
from fxloom.plans import trades as jobs
from fxloom.session import cut_lineage
from fxloom.sources.tables import RateTables


@pytest.fixture(scope="module")
def profits(spark, odd):
    """Realized profit per currency of the deals backtest."""
    t = RateTables(spark, odd)
    mart = deals.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim)
    return {r.currency: r.p for r in mart.groupBy("currency").agg(F.coalesce(F.sum("profit_fact"), F.lit(0)).alias("p")).collect()}


def test_reports_add_up_to_the_backtest(spark, odd, profits):
    def sums(df, column="profit"):
        found = {r.currency: r.p for r in df.groupBy("currency").agg(F.sum(column).alias("p")).collect()}
        return {c: found.get(c) or 0 for c in profits}

    assert sums(jobs.deal_ledger(spark, odd).where("hours_held = 1")) == profits
    assert sums(jobs.trade_threshold_sweep(spark, odd, ["0"])) == profits
    assert sums(jobs.stop_loss_backtest(spark, odd), "profit_held") == profits
    assert sums(jobs.profit_luck_test(spark, odd)) == profits


def test_risk_does_not_depend_on_the_size_of_blocks(spark, odd):
    t = RateTables(spark, odd)
    positions = cut_lineage(deals.open_positions(t.rate_ticks, t.rate_forecasts).where("date_hour < '2024-01-20'"))
    found = [sorted(tuple(r[:2]) + tuple(round(v, 4) for v in r[2:] if v is not None) for r in
                    trades.portfolio_value_at_risk(positions, 48, block).collect()) for block in (7, 48, 1000)]
    assert found[0] == found[1] == found[2] and len(found[0]) > 10
    assert trades.portfolio_value_at_risk(positions.limit(0)).count() == 0


def message(offset, minute, published, quote):
    text = '{"response":{"date":"2024-01-02T03:%02d:00Z","base":"AAA","rates":{"BBB":%s}}}' % (minute, quote)
    return None, bytearray(text.encode()), "t", 0, offset, datetime(2024, 1, 2, 3) + timedelta(minutes=published), 0


def test_closes_known_in_time_leave_out_late_records(spark):
    dim = spark.createDataFrame([(1, "BBB", False, 1)], schemas.DIMENSION)
    records = spark.createDataFrame([message(0, 10, 11, 2), message(1, 50, 60, 4), message(2, 40, 59, 8)], schemas.MESSAGES)
    row = trades.closes_known_in_time(records, dim).first()
    assert (row.rate, row.known_rate, row.was_known) == (Decimal("0.25"), Decimal("0.125"), True)
    row = trades.closes_known_in_time(records.where("offset = 1"), dim).first()
    assert (row.rate, row.known_rate, row.was_known) == (Decimal("0.25"), None, False)


def test_hindsight_is_the_difference_of_two_backtests(spark, sf001):
    t = RateTables(spark, sf001)
    found = {r.currency: r for r in jobs.hindsight_backtest(spark, sf001).collect()}
    mart = deals.deals(ticks_from_messages(t.rate_messages, t.currency_dim), t.rate_forecasts, t.currency_dim)
    want = {r.currency: (r.n, r.p or 0) for r in
            mart.groupBy("currency").agg(F.count("*").alias("n"), F.sum("profit_fact").alias("p")).collect()}
    assert {c: (r.n_hours, r.profit) for c, r in found.items()} == want
    assert all(r.n_hours_known <= r.n_hours and r.hindsight == r.profit - r.profit_known for r in found.values())
    assert any(r.n_hours_known < r.n_hours for r in found.values())
    # If every record had come in time, hindsight would be nothing.
    closes = trades.closes_known_in_time(t.rate_messages.withColumn("timestamp", F.lit("2000-01-01").cast("timestamp")), t.currency_dim)
    assert trades.hindsight_backtest(cut_lineage(closes), t.rate_forecasts).where("hindsight != 0 or n_restated != 0").count() == 0
