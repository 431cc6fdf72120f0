from collections import Counter

import duckdb
import pytest

from fxloom.plans import feed

from .snapshot_rules import classify, rate


def _messages(root):
    return duckdb.sql(f"""SELECT partition, "offset", value FROM read_parquet('{root}/rate_messages.parquet')""").fetchall()


def _scales(root):
    rows = duckdb.sql(f"SELECT id, currency, scale FROM read_parquet('{root}/currency_dim.parquet') "
                      "WHERE is_basic = false AND currency IS NOT NULL ORDER BY id NULLS LAST").fetchall()
    scales = {}
    for _id, code, scale in rows:
        scales.setdefault(code, scale)
    return scales


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_parse_snapshots(spark, root):
    got = {(r.partition, r.offset): (r.accepted, r.snapshot_time, r.base, r.n_quotes)
           for r in feed.parse_snapshots(spark, root).collect()}
    want = {}
    for part, off, value in _messages(root):
        reason, doc = classify(value)
        want[(part, off)] = (True, doc[0], doc[1], len(doc[2])) if reason is None else (False, None, None, None)
    assert got == want


def test_normalize_and_rejects(spark, root):
    scales = _scales(root)
    want_ticks, want_rejects = Counter(), Counter()
    for part, off, value in _messages(root):
        reason, doc = classify(value)
        if reason:
            want_rejects[(part, off, None, reason)] += 1
            continue
        for code, quote in doc[2].items():
            if code not in scales:
                continue
            r, why = rate(quote, scales[code])
            if why:
                want_rejects[(part, off, code, why)] += 1
            else:
                want_ticks[(part, off, doc[0], code, r)] += 1
    got_ticks = Counter(tuple(r) for r in feed.normalize_quotes(spark, root).collect())
    assert got_ticks == want_ticks
    got_rejects = Counter(tuple(r) for r in feed.ingest_rejects(spark, root).collect())
    assert got_rejects == want_rejects


def test_untracked_and_completeness(spark, root):
    scales = _scales(root)
    codes, completeness = {}, {}
    for part, off, value in _messages(root):
        reason, doc = classify(value)
        if reason:
            continue
        tradable = [c for c in doc[2] if c in scales]
        completeness[(part, off)] = (doc[0], len(tradable), len(doc[2]) - len(tradable), len(scales) - len(tradable))
        for c in doc[2]:
            if c not in scales:
                n, first, last = codes.get(c, (0, doc[0], doc[0]))
                codes[c] = (n + 1, min(first, doc[0]), max(last, doc[0]))
    got = {r.code: (r.n_entries, r.first_seen, r.last_seen) for r in feed.untracked_currency_codes(spark, root).collect()}
    assert got == codes
    got = {(r.partition, r.offset): (r.snapshot_time, r.n_tradable, r.n_other, r.n_missing)
           for r in feed.snapshot_completeness(spark, root).collect()}
    assert got == completeness
