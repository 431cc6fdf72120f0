from datetime import date

from fxloom.operators import quality, tick_store


def test_repeats_are_counted_by_more_tasks_as_rows_grow(spark, monkeypatch, capsys):
    monkeypatch.setattr(tick_store, "ROWS_PER_TASK", 100)
    ticks = spark.range(4000).selectExpr("timestamp'2024-03-01 00:00:00Z' + make_interval(0, 0, 0, 0, 0, 0, id div 4) datetime",
                                         "'EUR' currency", "cast(1 + id % 2 as decimal(13,8)) rate")
    report = quality.duplicate_ticks_report(ticks)
    assert [tuple(r) for r in report.collect()] == [(date(2024, 3, 1), 4000, 2000, 1000)]
    report.explain()
    assert ", 40), REPARTITION_BY_NUM" in capsys.readouterr().out
