"""The deals backtest against a plain-Python statement of its rules, on random made-up series."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxloom import schemas
from fxloom.operators import deals as deal_ops

T0 = datetime(2024, 1, 1)
LOT = 1_000_000
rate = st.one_of(st.none(), st.integers(min_value=1, max_value=9).map(lambda v: Decimal(v)))
tick = st.tuples(st.integers(0, 40 * 60), st.sampled_from(["AAA", "BBB"]), rate)
forecast = st.tuples(st.integers(0, 40 * 60), st.integers(0, 3), st.sampled_from(["AAA", "BBB"]), rate)


def _motion(new, old):
    if new is None or old is None:
        return None
    return "up" if new > old else "down" if new < old else "no motion"


def expected(ticks, forecasts):
    closes = {}
    for minute, code, r in ticks:
        t = T0 + timedelta(minutes=minute)
        key = (code, t.replace(minute=0))
        cur = closes.get(key)
        # latest time wins; at equal times the larger rate, NULL lowest
        rank = (t, r is not None, r or 0)
        if cur is None or rank > cur[0]:
            closes[key] = (rank, r)
    winners = {}
    for minute, ahead, code, r in forecasts:
        issued = T0 + timedelta(minutes=minute)
        target = issued.replace(minute=0) + timedelta(hours=ahead)
        rank = (issued, r is not None, r or 0)
        if (code, target) not in winners or rank > winners[(code, target)][0]:
            winners[(code, target)] = (rank, r, issued.replace(minute=0))
    future = {}
    for (code, target), (_, r, issue_hour) in winners.items():
        if (code, issue_hour) not in future or target < future[(code, issue_hour)][0]:
            future[(code, issue_hour)] = (target, r)
    out = {}
    for (code, hour), (_, fact) in closes.items():
        fut = future.get((code, hour), (None, None))[1]
        prev = closes.get((code, hour - timedelta(hours=1)))
        prev_fact = prev[1] if prev else None
        pred = future.get((code, hour - timedelta(hours=1)), (None, None))[1] if prev else None
        pos = lambda f, c: LOT if (f is not None and c is not None and f > c) else -LOT if (f is not None and c is not None and f < c) else 0
        if prev:
            p = pos(pred, prev_fact)
            profit = None if fact is None else (p * fact - (p * prev_fact if p else 0))
        else:
            profit = None
        out[(code, hour)] = (prev_fact, pred, fact, fut, _motion(pred, prev_fact), _motion(fact, prev_fact),
                             _motion(fut, fact), None if pred is None or prev_fact is None else abs(pred - prev_fact) * LOT,
                             profit, None if fut is None or fact is None else abs(fut - fact) * LOT)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tick, min_size=1, max_size=25), st.lists(forecast, max_size=15))
def test_backtest_matches_rules(spark, ticks, forecasts):
    dim = spark.createDataFrame([(1, "BAS", True, 1), (2, "AAA", False, 1)], schemas.DIMENSION)
    tdf = spark.createDataFrame([(T0 + timedelta(minutes=m), c, r) for m, c, r in ticks], schemas.TICKS)
    fdf = spark.createDataFrame([(T0 + timedelta(minutes=m), c, r, (T0 + timedelta(minutes=m)).replace(minute=0)
                                  + timedelta(hours=a)) for m, a, c, r in forecasts], schemas.FORECASTS)
    got = {}
    for r in deal_ops.deals(tdf, fdf, dim).collect():
        got[(r.currency, r.date_hour)] = (r.prev_rate_fact, r.rate_predicted, r.rate_fact, r.rate_future,
                                          r.motion_predicted, r.motion_fact, r.motion_future,
                                          r.profit_predicted, r.profit_fact, r.profit_future)
    want = expected(ticks, forecasts)
    norm = lambda d: {k: tuple(None if v is None else (v if isinstance(v, str) else Decimal(v).normalize())
                               for v in vals) for k, vals in d.items()}
    assert norm(got) == norm(want)
