"""Snapshot decoding against the plain-Python rules on generated payloads (made up for the test)."""

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxloom import schemas
from fxloom.operators import snapshots

from .snapshot_rules import classify, rate

quote = st.one_of(st.none(), st.floats(min_value=1e-7, max_value=1e4, allow_nan=False), st.integers(0, 3),
                  st.sampled_from(["n/a", "1.5", True, {"a": 1}, [1]]))
code = st.sampled_from(["USD", "INR", "RUB", "usd", "XXX", " US"])
date = st.sampled_from(["2024-01-02T09:10:00Z", "2024-01-02", "2024-01-02T09:10:00+00:00", "2024-01-02T09:10:00.5Z",
                        "2024-01-02T09:10:00", "bad", "", "2024-13-02", None, 5])
rates = st.one_of(st.lists(st.tuples(code, quote), max_size=5), st.sampled_from(["none", "list", "text"]))


def render(d, r, with_response):
    if not with_response:
        return '{"meta": {"code": 429}, "response": []}'
    if r == "none":
        body = ""
    elif r == "list":
        body = ', "rates": [1, 2]'
    elif r == "text":
        body = ', "rates": "x"'
    else:
        body = ', "rates": {' + ", ".join(f"{json.dumps(c)}: {json.dumps(q)}" for c, q in r) + "}"
    when = "" if d is None else f'"date": {json.dumps(d)}, '
    return '{"response": {' + when + '"base": "RUB"' + body + "}}"


payload = st.builds(render, date, rates, st.booleans())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=30))
def test_decoding_matches_rules(spark, payloads):
    dim = spark.createDataFrame([(1, "RUB", True, 1), (2, "USD", False, 1), (3, "INR", False, 100)], schemas.DIMENSION)
    rows = [(None, p.encode(), "t", 0, i, datetime(2024, 1, 2, 10), 0) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, schemas.MESSAGES)
    got = {r.offset: (r.accepted, r.snapshot_time, r.n_quotes) for r in snapshots.parse_snapshots(messages).collect()}
    want, want_rejects, want_ticks = {}, [], []
    scales = {"USD": 1, "INR": 100}
    for i, p in enumerate(payloads):
        reason, doc = classify(p.encode())
        want[i] = (False, None, None) if reason else (True, doc[0], len(doc[2]))
        if reason:
            want_rejects.append((i, None, reason))
            continue
        for c, q in doc[2].items():
            if c in scales:
                value, why = rate(q, scales[c])
                if why:
                    want_rejects.append((i, c, why))
                else:
                    want_ticks.append((i, c, value))
    assert got == want
    got_rejects = sorted((r.offset, r.currency or "", r.reason) for r in snapshots.ingest_rejects(messages, dim).collect())
    assert got_rejects == sorted((i, c or "", w) for i, c, w in want_rejects)
    got_ticks = sorted((r.offset, r.currency, r.rate) for r in snapshots.normalize_quotes(messages, dim).collect())
    assert got_ticks == sorted(want_ticks, key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0))
