import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fxloom.plans import analytics, feed

from .snapshot_rules import classify
from .test_snapshots import _messages, _scales

import duckdb


def _records(root):
    return duckdb.sql(f"""SELECT partition, "offset", value, timezone('UTC', timestamp) AS ts
                          FROM read_parquet('{root}/rate_messages.parquet')""").fetchall()


def _within_rank(values, got, q, tol):
    """``got`` is one of ``values`` whose ascending rank is within ``tol`` of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    lo, hi = max(1, math.floor(exact - tol * n)), min(n, math.ceil(exact + tol * n))
    return any(abs(v - got) < 1e-9 for v in values[lo - 1:hi])


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_late_messages(spark, root):
    want = {}
    for part, off, value, ts in _records(root):
        reason, doc = classify(value)
        if reason is None:
            delay = (ts - doc[0]).total_seconds()
            if delay > 60:
                want[(part, off)] = (doc[0], ts, delay)
    got = {(r.partition, r.offset): (r.snapshot_time, r.published, r.delay_seconds)
           for r in feed.late_messages(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k][2] - want[k][2]) < 1e-6 and got[k][:2] == want[k][:2] for k in want)


def test_publish_snapshots(spark, root):
    rows = feed.publish_snapshots(spark, root).collect()
    values = Counter(bytes(v) for _, _, v, _ in _records(root) if v is not None)
    assert Counter(bytes(r.value) for r in rows) == values
    for r in rows:
        reason, doc = classify(r.value)
        if reason is None:
            assert r.key.decode() == doc[0].strftime("%Y-%m-%dT%H:%M:%SZ")
        if reason in ("not_json", "no_rates", "bad_date"):
            assert r.key is None


def test_published_records_are_in_the_target_in_order(spark, root, tmp_path):
    target = str(tmp_path / "topic")
    returned = [(r.key, r.value) for r in feed.publish_snapshots(spark, root, target).collect()]
    files = sorted((tmp_path / "topic").glob("part-*.parquet"))
    written = [r for f in files for r in pq.read_table(f).to_pylist()]
    places = [(r["partition"], r["offset"]) for r in written]
    assert places == sorted(places)
    assert Counter((r["key"], r["value"]) for r in written) == Counter((k and bytes(k), bytes(v)) for k, v in returned)


def test_approx_publish_delay_quantiles(spark, root):
    delays = defaultdict(list)
    for _, _, value, ts in _records(root):
        reason, doc = classify(value)
        if reason is None:
            delays[ts.date()].append((ts - doc[0]).total_seconds())
    rows = feed.approx_publish_delay_quantiles(spark, root).collect()
    assert {r.day for r in rows} == set(delays)
    for r in rows:
        assert r.n_records == len(delays[r.day])
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(delays[r.day], got, q, 0.01)


def test_approx_daily_distinct_codes(spark, root):
    codes, records = defaultdict(set), Counter()
    for _, _, value, _ in _records(root):
        reason, doc = classify(value)
        if reason is None:
            day = doc[0].date()
            records[day] += 1
            codes[day].update(doc[2])
    rows = feed.approx_daily_distinct_codes(spark, root).collect()
    assert {r.day: r.n_records for r in rows} == dict(records)
    assert all(abs(r.approx_codes - len(codes[r.day])) <= 0.05 * len(codes[r.day]) for r in rows)


def test_heavy_hitter_unknown_codes(spark, root):
    scales = _scales(root)
    counts = Counter()
    for _, _, value in _messages(root):
        reason, doc = classify(value)
        if reason is None:
            counts.update(c for c in doc[2] if c not in scales)
    n = sum(counts.values())
    rows = feed.heavy_hitter_unknown_codes(spark, root).collect()
    assert len(rows) == min(10, len(counts))
    kth = sorted(counts.values(), reverse=True)[len(rows) - 1]
    assert all(counts[r.code] - 0.001 * n <= r.n_entries <= counts[r.code] for r in rows)
    must = {c for c, v in counts.items() if v > kth + 0.002 * n}
    assert must <= {r.code for r in rows}


def test_approx_return_quantiles(spark, root):
    returns = defaultdict(list)
    for r in analytics.hourly_returns(spark, root).collect():
        returns[r.currency].append(r.log_return)
    rows = analytics.approx_return_quantiles(spark, root).collect()
    assert {r.currency for r in rows} == set(returns)
    for r in rows:
        assert r.n_returns == len(returns[r.currency])
        for q, got in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert _within_rank(returns[r.currency], got, q, 0.01)


def test_hourly_rate_matrix(spark, root):
    from fxloom.operators.series import hourly_close
    from fxloom.sources.tables import RateTables

    t = RateTables(spark, root)
    tradable = {r.currency for r in t.currency_dim.where("is_basic = false").collect()}
    want = defaultdict(dict)
    for r in hourly_close(t.rate_ticks).collect():
        if r.rate is not None and r.currency in tradable:
            want[r.date_hour][r.currency] = r.rate
    got = {r.date_hour: (dict(r.rates), r.n_currencies) for r in analytics.hourly_rate_matrix(spark, root).collect()}
    assert got == {h: (m, len(m)) for h, m in want.items()}
