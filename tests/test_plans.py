"""Physical-plan checks: broadcast lookups, single JSON parse, pushed filters, no Python in SQL paths."""

import re

from fxloom.plans import deals_mart, feed, hourly


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deals_mart_plan(spark, sf01):
    plan = _plan(deals_mart.deals_mart(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_topic_is_parsed_once(spark, sf01):
    plan = _plan(feed.normalize_quotes(spark, sf01))
    assert plan.count("from_json(") == 1
    assert "BroadcastHashJoin" in plan


def test_mart_scans_are_pruned(spark, sf01):
    df = hourly.hourly_rates_mart(spark, sf01)
    plan = _plan(df)
    # Ticks and daily rates are cut to whole days around the month inside the scans.
    assert re.search(r"DataFilters: \[\(datetime#\d+ >= 2024-01-29 00:00:00\)", plan)
    assert re.search(r"DataFilters: \[\(date#\d+ >= 2024-01-29 00:00:00\)", plan)
    assert "CartesianProduct" not in plan and "EvalPython" not in plan


def test_mart_scans_ticks_once(spark, sf001):
    df = hourly.hourly_rates_mart(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "rate_ticks" in line]
    assert len(scans) == 1
