"""Input that must be refused without stopping a job, and reads that must not hide losses."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fxloom.operators.currencies import dimension_problems
from fxloom.functions.snapshot import decode, quote_reason, rate_from_quote, snapshot_columns, stored_rate
from fxloom.plans.cycle import trading_cycle

GOOD = '{"response":{"date":"2024-01-02T03:04:05Z","base":"AAA","rates":{"BBB":%s}}}'


@pytest.mark.parametrize("value, reason", [
    ((GOOD % "1.5").encode(), None),
    ((GOOD % "-0.5").encode(), None),
    ((GOOD % '"Infinity"').encode(), "bad_quote"),
    ((GOOD % '"-INF"').encode(), "bad_quote"),
    ((GOOD % "1.5" + " trailing").encode(), "not_json"),
    ((GOOD % "1.5" + "," + GOOD % "2").encode(), "not_json"),
    ((GOOD % "1.5" + "] trailing").encode(), "not_json"),
    ((GOOD % "1.5" + "],[1").encode(), "not_json"),
    ((GOOD % "1.5" + ',{"end":"0"}] x').encode(), "not_json"),
    ((" \n" + GOOD % "1.5" + "\n ").encode(), None),
    ((GOOD % "1.5").replace('"', "'").encode(), "not_json"),
    ((GOOD % "1.5").encode().replace(b"AAA", b"A\xffA"), "not_json"),
])
def test_only_valid_documents_are_accepted(spark, value, reason):
    df = spark.createDataFrame([(bytearray(value),)], "value binary")
    row = df.select(snapshot_columns(decode(F.col("value")), F.col("value"))["reason"].alias("reason")).first()
    assert row.reason == reason


@pytest.mark.parametrize("base, text", [
    ('"AAA"', "AAA"), ('"5"', "5"), ("5", None), ("null", None), ("true", None), ('{"a": 1}', None), ('["A"]', None),
    ('{"a": 1, "a": 2}', None), ('""', ""),
])
def test_only_a_text_base_is_returned(spark, base, text):
    value = (GOOD % "1.5").replace('"AAA"', base).encode()
    columns = snapshot_columns(decode(F.col("value")), F.col("value"))
    row = spark.createDataFrame([(bytearray(value),)], "value binary").select(columns["accepted"].alias("ok"),
                                                                             columns["base"].alias("base")).first()
    assert tuple(row) == (True, text)


def test_large_negative_rate_is_refused_not_raised(spark):
    row = spark.createDataFrame([(-0.000001, 1)], "quote float, scale int").select(
        rate_from_quote(F.col("quote"), F.col("scale")).alias("rate"), "quote").select(
        quote_reason(F.col("quote"), F.col("rate")).alias("reason"), stored_rate(F.col("rate")).alias("rate")).first()
    assert tuple(row) == ("rate_overflow", None)


def test_code_with_line_break_is_a_problem(spark):
    dim = spark.createDataFrame([(1, "AAA", True, 1), (2, "BBB\n", False, 1)],
                                "id int, currency string, is_basic boolean, scale int")
    assert "bad_code" in {r.problem for r in dimension_problems(dim).collect()}


def test_cycle_after_a_skipped_one_takes_all_records(spark, sf001, tmp_path):
    steps, once = str(tmp_path / "steps"), str(tmp_path / "once")
    for moment in ("2024-02-28T10:30:00Z", "2024-02-28T15:30:00Z"):  # four hourly cycles are missing in between
        trading_cycle(spark, sf001, as_of=moment, workspace=steps)
    trading_cycle(spark, sf001, as_of="2024-02-28T15:30:00Z", workspace=once)
    stepped, whole = (spark.read.parquet(f"{w}/new_ticks").select("datetime", "currency", "rate") for w in (steps, once))
    assert stepped.exceptAll(whole).count() == whole.exceptAll(stepped).count() == 0


def test_cycle_from_a_given_time_on_leaves_older_records_to_the_next(spark, sf001, tmp_path):
    partly, once = str(tmp_path / "partly"), str(tmp_path / "once")
    moment = "2024-02-28T15:30:00Z"
    trading_cycle(spark, sf001, as_of=moment, since="2024-02-28T14:00:00Z", workspace=partly)
    first = spark.read.parquet(f"{partly}/new_ticks").count()
    trading_cycle(spark, sf001, as_of=moment, workspace=partly)
    trading_cycle(spark, sf001, as_of=moment, workspace=once)
    stored = [sorted(map(str, spark.read.parquet(f"{w}/new_ticks").collect())) for w in (partly, once)]
    assert stored[0] == stored[1] and len(stored[1]) > first


def test_cycle_reads_records_that_land_late(spark, sf001, tmp_path):
    root, steps, once = tmp_path / "tables", str(tmp_path / "steps"), str(tmp_path / "once")
    root.mkdir()
    for table in Path(sf001).glob("*.parquet"):
        if table.name != "rate_messages.parquet":
            (root / table.name).symlink_to(table)
    messages = spark.read.parquet(f"{sf001}/rate_messages.parquet").where("timestamp <= '2024-02-28T15:30:00Z'")
    is_late = F.col("offset") % 3 == 0
    target = str(root / "rate_messages.parquet")
    messages.where(~is_late).write.parquet(target)
    trading_cycle(spark, str(root), as_of="2024-02-28T10:30:00Z", workspace=steps)
    # Published before the first cycle, landed after it; one record in six comes a second time.
    late = messages.where(is_late | (F.col("offset") % 6 == 1)).withColumn("offset", F.col("offset") + 10_000_000)
    late.write.mode("append").parquet(target)
    trading_cycle(spark, str(root), as_of="2024-02-28T15:30:00Z", workspace=steps)
    trading_cycle(spark, str(root), as_of="2024-02-28T15:30:00Z", workspace=once)
    stepped, whole = (spark.read.parquet(f"{w}/new_ticks").select("datetime", "currency", "rate") for w in (steps, once))
    assert whole.count() > 0
    assert stepped.exceptAll(whole).count() == whole.exceptAll(stepped).count() == 0
