from collections import Counter
from datetime import date, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from fxloom.operators import tick_store
from fxloom.operators.snapshots import ticks_from_messages
from fxloom.plans import maintenance
from fxloom.sources.tables import RateTables

from .snapshot_rules import classify, rate
from .test_snapshots import _scales


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _history(root):
    return duckdb.sql(f"""SELECT request_date, timezone('UTC', fetched_at), status, body
                          FROM read_parquet('{root}/history_responses.parquet')""").fetchall()


def _usable(rows):
    return [r for r in rows if r[2] == 200 and classify(r[3].encode() if r[3] is not None else None)[0] is None]


def test_backfill_range(spark, root):
    rows = _history(root)
    days = [date(2024, 3, 31) - timedelta(days=90 - i) for i in range(91)]
    usable = _usable(rows)
    want = {d: (sum(1 for r in rows if r[0] == d), max((r[1] for r in usable if r[0] == d), default=None)) for d in days}
    got = {r.day: (r.n_fetches, r.chosen_fetched_at) for r in maintenance.backfill_range(spark, root).collect()}
    assert got == want
    assert maintenance.backfill_range(spark, root, n_days=-1).count() == 0
    assert maintenance.backfill_range(spark, root, n_days=0).count() == 1


def test_backfill_daily_rates(spark, root, tmp_path):
    rows = _history(root)
    scales = _scales(root)
    stored = {(d.replace(hour=0, minute=0, second=0, microsecond=0), c) for d, c in duckdb.sql(
        f"SELECT timezone('UTC', date), currency FROM read_parquet('{root}/daily_rates.parquet') "
        "WHERE date IS NOT NULL AND currency IS NOT NULL").fetchall()}
    lo, hi = date(2024, 1, 1), date(2024, 3, 31)
    chosen = {}
    for r in _usable(rows):
        if lo <= r[0] <= hi and (r[0] not in chosen or (r[1], r[3]) > (chosen[r[0]][1], chosen[r[0]][3])):
            chosen[r[0]] = r
    want = Counter()
    for r in chosen.values():
        _, doc = classify(r[3].encode())
        day = doc[0].replace(hour=0, minute=0, second=0, microsecond=0)
        for code, quote in doc[2].items():
            if code in scales:
                value, why = rate(quote, scales[code])
                if why is None and (day, code) not in stored:
                    want[(day, code, value)] += 1
    target = str(tmp_path / "daily")
    got = Counter(tuple(r) for r in maintenance.backfill_daily_rates(spark, root, daily_table=target).collect())
    assert got == want
    assert spark.read.parquet(target).count() == sum(want.values())


def test_append_new_ticks_is_idempotent(spark, root, tmp_path):
    t = RateTables(spark, root)
    merged = maintenance.append_new_ticks(spark, root, target=str(tmp_path / "merged"))
    stored = t.rate_ticks.count()
    incoming = ticks_from_messages(t.rate_messages, t.currency_dim)
    fresh = {tuple(r) for r in incoming.collect()} - {tuple(r) for r in t.rate_ticks.select(*tick_store.KEY).collect()}
    assert merged.count() == stored + len(fresh)
    assert tick_store.merged_ticks(merged, incoming).count() == merged.count()


def test_compact_ticks_is_partitioned_by_day(spark, root, tmp_path):
    import os

    target = str(tmp_path / "compact")
    n = maintenance.compact_ticks(spark, root, target=target).count()
    assert n == RateTables(spark, root).rate_ticks.distinct().count()
    assert any(name.startswith("day=") for name in os.listdir(target))
    assert maintenance.compact_ticks(spark, root, target=target).count() == n
    assert any(".replaced-" in name for name in os.listdir(tmp_path))


def test_compaction_spreads_more_rows_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tick_store, "ROWS_PER_TASK", 100)
    # Ticks without a time are divided as well.
    rows = spark.range(4000).selectExpr("timestamp_seconds(if(id < 0, id, null)) datetime", "cast(id div 2 as string) currency",
                                        "cast(id div 2 as decimal(13,8)) rate")
    tasks = tick_store.compacted_ticks(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in tasks) == 2000
    assert len(tasks) > 30 and max(n for _, n in tasks) < 200
