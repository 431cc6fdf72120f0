"""Row-multiset comparison of Spark results with DuckDB results of the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("currency_dim", "rate_messages", "rate_ticks", "daily_rates", "history_responses", "rate_forecasts",
          "exposure_limits")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places) if places < 8 else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places: int = 6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(df, sql: str, root: str, places: int = 6, cols: list[str] | None = None):
    """Assert that a Spark DataFrame and a DuckDB statement return the same multiset of rows."""
    dcols, drows = duckdb_rows(sql, root)
    names = cols or df.columns
    assert list(names) == list(dcols[: len(names)]) or cols is not None, (names, dcols)
    srows = [tuple(r[c] for c in names) for r in df.select(*names).collect()]
    idx = [dcols.index(c) for c in names]
    drows = [tuple(r[i] for i in idx) for r in drows]
    a, b = normalize(srows, places), normalize(drows, places)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
                             f"only in spark: {only_s}; only in duckdb: {only_d}")
