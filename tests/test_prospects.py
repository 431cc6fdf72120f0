"""Ranges and chances learned from the past, and the refreshed backtest, against plain versions and their laws."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fxloom.operators import deals, prospects
from fxloom.plans import deals_mart
from fxloom.session import cut_lineage
from fxloom.sources.tables import RateTables


@pytest.fixture(scope="module")
def positions(spark, odd):
    t = RateTables(spark, odd)
    return cut_lineage(deals.open_positions(t.rate_ticks, t.rate_forecasts))


def plain_chances(rows, caution=50.0):
    """(profit, known deals, base, chance) per currency and hour, week by week in plain loops."""
    close = {(r.currency, r.date_hour): r.rate_fact for r in rows}
    last, found = {}, []
    for r in sorted(rows, key=lambda r: (r.currency, r.date_hour)):
        before, last[r.currency] = last.get(r.currency), r.rate_fact
        if not r.amount_cur:
            continue
        sign = 1 if r.amount_cur > 0 else -1
        traits = [("currency", r.currency), ("sign", sign)]
        if r.rate_fact:
            traits.append(("size", math.floor(math.log2(abs(float(r.rate_future - r.rate_fact) / float(r.rate_fact))))))
        if before is not None:
            traits.append(("follows", sign * ((r.rate_fact > before) - (r.rate_fact < before))))
        later = close.get((r.currency, r.date_hour + timedelta(hours=1)))
        found.append((r, traits, None if later is None else r.amount_cur * (later - r.rate_fact)))
    result = {}
    for r, traits, profit in found:
        midnight = r.date_hour.replace(hour=0)
        monday = midnight - timedelta(days=midnight.weekday())
        known = [(t, p > 0) for d, t, p in found if p is not None and d.date_hour <= monday - timedelta(hours=2)]
        won = sum(w for _, w in known)
        lost = len(known) - won
        base = won / len(known) if known else None
        chance = base
        if won and lost:
            odds = math.log(won / lost)
            for trait in traits:
                seen = Counter(w for t, w in known if trait in t)
                if seen:
                    average = caution * seen.total() / len(known)
                    odds += math.log((seen[True] + average) / (won + caution)) - math.log((seen[False] + average) / (lost + caution))
            chance = 1 / (1 + math.exp(-odds))
        result[r.currency, r.date_hour] = profit, len(known), base, chance
    return result


def test_chances_match_plain_loops(spark, positions):
    some = positions.where(F.crc32(F.col("currency").cast("binary")) % 8 == 1)
    want = plain_chances(some.collect())
    found = {(r.currency, r.date_hour): r for r in prospects.deal_success_chance(some).collect()}
    assert found.keys() == want.keys() and len(want) > 50
    for key, (profit, n_known, base, chance) in want.items():
        r = found[key]
        assert (r.profit, r.n_known) == (profit, n_known)
        assert (r.base, r.chance) == (base, chance) if base is None else math.isclose(r.chance, chance) and math.isclose(r.base, base)


def test_later_closes_never_change_a_chance(spark, positions):
    def chances(rows):
        return {(r.currency, r.date_hour): r.chance for r in prospects.deal_success_chance(rows).where("date_hour < '2024-02-14'").collect()}

    changed = positions.withColumn("rate_fact", F.when(F.col("date_hour") >= "2024-02-14", F.col("rate_fact") / 2)
                                   .otherwise(F.col("rate_fact")).cast("decimal(13,8)"))
    want, found = chances(positions), chances(changed)
    assert want.keys() == found.keys()
    assert all(a == b if a is None else math.isclose(a, found[k]) for k, a in want.items() for b in [found[k]])
    assert prospects.deal_success_chance(positions.limit(0)).count() == 0


def test_chances_find_deals_that_earn(spark):
    # Made up: one currency's deals nearly always earn, the other's nearly never.
    start, rows = datetime(2024, 1, 1), []
    for h in range(800):
        for code, step in (("AAA", 1), ("BBB", -1)):
            rate = 100 + step * h * 0.01 if h % 10 else 100 + step * (h - 3) * 0.01
            rows.append((start + timedelta(hours=h), code, str(rate), str(rate + 1), 1_000_000))
    made = spark.createDataFrame(rows, "date_hour timestamp, currency string, rate_fact string, rate_future string, amount_cur long")
    made = made.withColumns({c: F.col(c).cast("decimal(13,8)") for c in ("rate_fact", "rate_future")})
    found = prospects.deal_success_chance(made).where("date_hour >= '2024-01-15'").groupBy("currency").agg(F.avg("chance")).collect()
    chance = dict(map(tuple, found))
    assert chance["AAA"] > 0.7 and chance["BBB"] < 0.3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refreshed_backtest_equals_a_rebuild(spark, request, tmp_path, which):
    from fxloom.operators.snapshots import ticks_from_messages

    root, mart = request.getfixturevalue(which), str(tmp_path / "mart")
    t = RateTables(spark, root)
    old = {(r.currency, r.date_hour): r for r in deals.deals(t.rate_ticks, t.rate_forecasts, t.currency_dim).collect()}
    ticks = t.rate_ticks.select("datetime", "currency", "rate").union(ticks_from_messages(t.rate_messages, t.currency_dim))
    new = {(r.currency, r.date_hour): r for r in deals.deals(ticks, t.rate_forecasts, t.currency_dim).collect()}
    want = {k: ("changed" if k in old else "new", old[k].rate_fact if k in old else None, r.rate_fact,
                old[k].profit_fact if k in old else None, r.profit_fact) for k, r in new.items() if r != old.get(k)}
    found = deals_mart.refresh_deals_mart(spark, root, mart)
    assert {(r.currency, r.date_hour): tuple(r[2:]) for r in found.select(
        "currency", "date_hour", "change", "old_rate", "new_rate", "old_profit", "new_profit").collect()} == want and want
    stored = spark.read.parquet(mart)
    assert Counter(stored.drop("day").collect()) == Counter(new.values())
    files = {p: p.stat().st_mtime_ns for p in Path(mart).rglob("*.parquet")}
    assert deals_mart.refresh_deals_mart(spark, root, mart).count() == 0
    assert {p: p.stat().st_mtime_ns for p in Path(mart).rglob("*.parquet")} == files
