"""Hand-worked cases: snapshot decoding, the hourly mart and the deals backtest.

All rows here are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from fxloom import schemas
from fxloom.operators import deals as deal_ops
from fxloom.operators import snapshots
from fxloom.plans.hourly import hourly_rates

D = Decimal


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([(1, "RUB", True, 1), (2, "USD", False, 1), (3, "INR", False, 100)], schemas.DIMENSION)


def _messages(spark, payloads):
    rows = [(None, None if p is None else p.encode(), "t", 0, i, datetime(2024, 1, 2, 9, 10, 5), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


BASE = '{"meta": {"code": 200, "disclaimer": "test"}, "response": {"date": "%s", "base": "RUB", "rates": {%s}}}'


def _ticks(spark, payload, dim):
    return sorted((r.currency, r.datetime, r.rate)
                  for r in snapshots.normalize_quotes(_messages(spark, [payload]), dim).collect())


def test_snapshot_cases(spark, dim):
    full = BASE % ("2024-01-02T09:10:00Z", '"RUB": 1.0, "USD": 0.015625, "INR": 1.25, "XXX": 2.0')
    t = datetime(2024, 1, 2, 9, 10)
    assert _ticks(spark, full, dim) == [("INR", t, D("80.00000000")), ("USD", t, D("64.00000000"))]
    date_only = BASE % ("2024-01-02", '"USD": 0.015625, "INR": 1.25')
    assert [r[1] for r in _ticks(spark, date_only, dim)] == [datetime(2024, 1, 2)] * 2
    assert _ticks(spark, BASE % ("2024-01-02T09:10:00Z", '"USD": 0.0125'), dim) == [("USD", t, D("79.99999881"))]
    assert _ticks(spark, BASE % ("2024-01-02T09:10:00Z", '"USD": null'), dim) == [("USD", t, None)]
    for bad in ['"USD": 0', '"USD": 0.000001']:
        assert _ticks(spark, BASE % ("2024-01-02T09:10:00Z", bad), dim) == []


def test_rejects_reasons(spark, dim):
    payloads = [
        None,
        "<html><body>502</body></html>",
        '{"response": {"date": "2024-01-02T09:10:00Z", "base": "RUB", "rates": {"USD": 0.0156',
        '{"meta": {"code": 429}, "response": []}',
        BASE % ("bad", '"USD": 0.015625'),
        BASE % ("", '"USD": 0.015625'),
        BASE % ("2024-01-02T09:10:00Z", '"USD": "x", "INR": 1.25'),
        BASE % ("2024-01-02T09:10:00Z", '"USD": 0, "INR": 0.000001, "XXX": 0'),
        BASE % ("2024-01-02T09:10:00", '"USD": 0.015625'),
    ]
    got = sorted((r.offset, r.currency or "", r.reason)
                 for r in snapshots.ingest_rejects(_messages(spark, payloads), dim).collect())
    assert got == [(0, "", "null_value"), (1, "", "not_json"), (2, "", "not_json"), (3, "", "no_rates"),
                   (4, "", "bad_date"), (5, "", "bad_date"), (6, "", "bad_quote"),
                   (7, "INR", "rate_overflow"), (7, "USD", "zero_quote"), (8, "", "bad_date")]


def test_repeated_code_keeps_last_value(spark, dim):
    payload = BASE % ("2024-01-02T09:10:00Z", '"USD": 0.5, "USD": 0.015625')
    assert _ticks(spark, payload, dim) == [("USD", datetime(2024, 1, 2, 9, 10), D("64.00000000"))]


def _tables(spark):
    day2 = lambda h, m: datetime(2024, 1, 2, h, m)
    ticks = [(day2(9, 10), "USD", D(70)), (day2(9, 50), "USD", D(71)), (day2(10, 20), "USD", D("72.5")),
             (day2(11, 5), "USD", D(73)), (day2(12, 30), "USD", D("73.5")), (day2(15, 0), "USD", D(74)),
             (datetime(2024, 1, 3, 16, 0), "USD", D(75)),
             # odd rows: no time, no code, a repeat, a tie that loses (smaller rate) and a NULL-rate tie
             (None, "USD", D(1)), (day2(10, 20), None, D(1)), (day2(9, 50), "USD", D(71)),
             (day2(9, 50), "USD", D(50)), (day2(9, 50), "USD", None)]
    forecasts = [(day2(9, 15), "USD", D(69), datetime(2024, 1, 2, 10)), (day2(9, 55), "USD", D(72), datetime(2024, 1, 2, 10)),
                 (day2(10, 30), "USD", D("71.5"), datetime(2024, 1, 2, 11)),
                 (day2(12, 40), "USD", D("73.5"), datetime(2024, 1, 2, 13)),
                 (day2(15, 30), "USD", D("74.5"), datetime(2024, 1, 2, 16)),
                 (None, "USD", D(1), datetime(2024, 1, 2, 10))]
    daily = [(datetime(2024, 1, 1), "USD", D(68)), (datetime(2024, 1, 2), "USD", D(69)),
             (datetime(2024, 1, 2), "INR", D(80))]
    return (spark.createDataFrame(ticks, schemas.TICKS), spark.createDataFrame(forecasts, schemas.FORECASTS),
            spark.createDataFrame(daily, schemas.DAILY))


def test_hourly_mart(spark, dim):
    ticks, forecasts, daily = _tables(spark)
    rows = hourly_rates(ticks, daily, forecasts, dim, "2024-01-03T18:00:00Z").collect()
    assert len(rows) == 67 and {r.currency for r in rows} == {"USD"}
    by_hour = {r.date_hour: r for r in rows}
    day2 = lambda h: by_hour[datetime(2024, 1, 2, h)]
    assert all(by_hour[datetime(2024, 1, 1, h)].rate == 68 for h in range(24))
    assert [day2(h).rate for h in range(24)] == [D(71)] * 10 + [D("72.5"), D(73)] + [D("73.5")] * 3 + [D(74)] * 9
    assert {h: day2(h).rate_predicted for h in range(24) if day2(h).rate_predicted is not None} == \
        {10: D(72), 11: D("71.5"), 13: D("73.5"), 16: D("74.5")}
    assert {h: day2(h).rate_future for h in range(24) if day2(h).rate_future is not None} == \
        {9: D(72), 10: D("71.5"), 12: D("73.5"), 15: D("74.5")}
    assert all(by_hour[datetime(2024, 1, 3, h)].rate == 75 for h in range(19))
    assert {r.currency_id for r in rows} == {2}


EXPECTED_DEALS = [
    # hour, prev_rate_fact, rate_predicted, rate_fact, rate_future, motions, profit_predicted, profit_fact, profit_future
    (datetime(2024, 1, 2, 9), None, None, 71, 72, (None, None, "up"), None, None, 1000000),
    (datetime(2024, 1, 2, 10), 71, 72, "72.5", "71.5", ("up", "up", "down"), 1000000, 1500000, 1000000),
    (datetime(2024, 1, 2, 11), "72.5", "71.5", 73, None, ("down", "up", None), 1000000, -500000, None),
    (datetime(2024, 1, 2, 12), 73, None, "73.5", "73.5", (None, "up", "no motion"), None, 0, 0),
    (datetime(2024, 1, 2, 15), None, None, 74, "74.5", (None, None, "up"), None, None, 500000),
    (datetime(2024, 1, 3, 16), None, None, 75, None, (None, None, None), None, None, None),
]


def _as_tuple(r):
    dec = lambda v: None if v is None else D(v).quantize(D("1e-8"))
    return (r.date_hour, dec(r.prev_rate_fact), dec(r.rate_predicted), dec(r.rate_fact), dec(r.rate_future),
            (r.motion_predicted, r.motion_fact, r.motion_future), dec(r.profit_predicted), dec(r.profit_fact),
            dec(r.profit_future))


def test_deals_backtest(spark, dim):
    ticks, forecasts, _ = _tables(spark)
    rows = deal_ops.deals(ticks, forecasts, dim).collect()
    assert {r.currency_name for r in rows} == {"USD (1)"}
    got = sorted(_as_tuple(r) for r in rows)
    want = [(h, *[None if v is None else D(v).quantize(D("1e-8")) for v in (a, b, c, d)], m,
             *[None if v is None else D(v).quantize(D("1e-8")) for v in (e, f, g)])
            for h, a, b, c, d, m, e, f, g in EXPECTED_DEALS]
    assert got == sorted(want)


def test_deals_compat_counts_25_hours_as_adjacent(spark, dim):
    ticks, forecasts, _ = _tables(spark)
    rows = {r.date_hour: r for r in deal_ops.deals(ticks, forecasts, dim, compat=True).collect()}
    last = _as_tuple(rows[datetime(2024, 1, 3, 16)])
    q = lambda v: D(v).quantize(D("1e-8"))
    assert last == (datetime(2024, 1, 3, 16), q(74), q("74.5"), q(75), None, ("up", "up", None),
                    q(500000), q(1000000), None)


def test_compat_label_keeps_three_characters(spark):
    dim = spark.createDataFrame([(1, "ABC", False, 1000), (2, "ABD", False, None)], schemas.DIMENSION)
    from fxloom.operators.currencies import tradable_labels
    got = {r.currency: r.currency_name for r in tradable_labels(dim, compat=True).collect()}
    assert got == {"ABC": "ABC (100)", "ABD": "ABD ()"}
    got = {r.currency: r.currency_name for r in tradable_labels(dim).collect()}
    assert got == {"ABC": "ABC (1000)", "ABD": "ABD ()"}


def test_strict_dimension_load_fails_on_repeated_codes(spark, odd, sf01):
    from fxloom.operators.currencies import DimensionError
    from fxloom.plans.hourly import load_currency_dimension

    assert load_currency_dimension(spark, sf01).count() == 40
    with pytest.raises(DimensionError, match="XJI|GXQ"):
        load_currency_dimension(spark, odd)
