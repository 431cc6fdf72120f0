"""Jobs that rebuild, replay, merge and retire stored ticks."""

import os
import shutil
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fxloom import schemas
from fxloom.operators import backfill, deals, tick_store
from fxloom.operators.snapshots import ingest_rejects, ticks_from_messages
from fxloom.plans import maintenance
from fxloom.plans.hourly import hourly_rates
from fxloom.sources.tables import RateTables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def small(spark, sf001, tmp_path):
    """A copy of the smallest tables that a test may change."""
    root = tmp_path / "tables"
    root.mkdir()
    for name in schemas.COLUMNS:
        shutil.copy(f"{sf001}/{name}.parquet", root)
        os.chmod(root / f"{name}.parquet", 0o644)
    return str(root)


def test_rebuilt_store_holds_what_ingestion_and_backfill_give(spark, small, tmp_path):
    t = RateTables(spark, small)
    found = rows(maintenance.rebuild_rate_store(spark, small, str(tmp_path / "store")))
    ticks = {("ticks", *r) for r in rows(ticks_from_messages(t.rate_messages, t.currency_dim))}
    none = spark.createDataFrame([], schemas.DAILY)
    days, _ = backfill.backfill_rows(spark, t.history_responses, t.currency_dim, none, "2025-01-01", 1000)
    assert found == Counter(ticks | {("daily", *r) for r in rows(days)})
    again = maintenance.rebuild_rate_store(spark, small, str(tmp_path / "store"))
    assert rows(again) == found
    assert dict(spark.read.parquet(str(tmp_path / "store/rate_ticks.parquet")).dtypes)["rate"] == "decimal(13,8)"
    refused = spark.read.parquet(str(tmp_path / "store/rejects.parquet")).where("table_name = 'ticks'")
    assert rows(refused.select("partition", "offset", "currency", "reason")) == rows(
        ingest_rejects(t.rate_messages, t.currency_dim))


RECORDS = [(p, o, datetime(2024, 1, 1) + timedelta(hours=h)) for p, o, h in [
    (0, 5, 1), (0, 6, 9), (0, 7, 2), (0, 8, 10), (1, 1, 3), (1, 2, 4), (2, 0, 20)]]


def landed(spark, path, offsets, hour):
    # Made-up snapshots, one per offset.
    value = '{"response":{"date":"2024-01-02T%02d:00:00Z","base":"AAA","rates":{"BBB":%d}}}'
    spark.createDataFrame([(None, bytearray((value % (hour, o + 1)).encode()), "t", 0, o, datetime(2024, 1, 2, hour), 0)
                           for o in offsets], schemas.MESSAGES).coalesce(1).write.mode("append").parquet(path)


def test_merging_ticks_leaves_files_of_other_days_alone(spark, small, tmp_path):
    table = str(tmp_path / "ticks")
    maintenance.append_new_ticks(spark, small, table)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}

    before = files()
    day = datetime(2024, 1, 20, 12)
    new = spark.createDataFrame([(day, "ABC", None), (day, "ABC", None), (None, "ABC", None)], schemas.TICKS)
    for _ in range(2):
        maintenance.merge_ticks_by_day(new, table)
    after = files()
    assert {k: after[k] for k in before} == before
    assert {p.split("/")[-2] for p in set(after) - set(before)} == {"day=2024-01-20", "day=__HIVE_DEFAULT_PARTITION__"}
    assert spark.read.parquet(table).where("currency = 'ABC'").count() == 2


def test_retiring_ticks_changes_no_mart(spark, odd, tmp_path):
    t = RateTables(spark, odd)
    target, archive = str(tmp_path / "ticks"), str(tmp_path / "archive")
    kept = maintenance.retire_old_ticks(spark, odd, target=target, archive=archive)
    removed = spark.read.parquet(archive)
    ticks = t.rate_ticks.select(*tick_store.KEY)
    assert rows(kept) + rows(removed.select(*tick_store.KEY)) == rows(ticks)
    assert removed.count() > 20_000
    for mart in (lambda x: deals.deals(x, t.rate_forecasts, t.currency_dim),
                 lambda x: hourly_rates(x, t.daily_rates, t.rate_forecasts, t.currency_dim, "2024-02-29T23:30:00Z")):
        assert rows(mart(kept)) == rows(mart(ticks))
    # A run that is repeated, as after a failure, archives nothing twice; one over its own result changes nothing.
    kept = maintenance.retire_old_ticks(spark, odd, target=target, archive=archive)
    assert spark.read.parquet(archive).count() == removed.count()
    again, nothing = tick_store.retired_ticks(kept, F.lit("2024-03-01").cast("timestamp"))
    assert rows(again) == rows(kept) and nothing.count() == 0
