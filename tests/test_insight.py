"""Jobs on changes over time, checked against plain-Python versions of their definitions."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from statline.operators.change_points import cut_series
from statline.plans import ingest, insight

SCALES = ["sf0.001", "odd"]


def daily_means(rows) -> dict:
    """Each hero's mean win rate by day."""
    values = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["win_rate"] is not None:
            values[r["hero"]][r["snapshot_date"]].append(float(r["win_rate"]))
    return {hero: {d: sum(v) / len(v) for d, v in sorted(days.items())} for hero, days in values.items()}


def cost(values, cuts, strictness=3.0) -> float:
    n, bounds = len(values), [0, *cuts, len(values)]
    v = sum((a - b) ** 2 for a, b in itertools.pairwise(values)) / max(1, n - 1) / 2
    within = sum((x - sum(values[a:b]) / (b - a)) ** 2 for a, b in itertools.pairwise(bounds) for x in values[a:b])
    return within + strictness * v * math.log(n) * len(cuts)


def test_cuts_equal_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(40):
        values = [float(x) for x in np.repeat(rng.integers(0, 3, 3) * 4.0, rng.integers(1, 5, 3)) + rng.integers(0, 2, 1)[0] * rng.normal(size=1)]
        values = [round(v + float(x), 2) for v, x in zip(values, rng.normal(size=len(values)))]
        every = [c for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k)]
        least = min(cost(values, c) for c in every)
        wanted = min((c for c in every if cost(values, c) < least + 1e-9), key=lambda c: (len(c), c))
        assert cut_series(np.array(values), 3.0) == [0, *wanted]
        assert cut_series(np.array(values) * 7 + 100, 3.0) == [0, *wanted]


def test_no_cut_without_change_and_planted_ones_are_found():
    assert cut_series(np.full(100, 51.37), 3.0) == [0] and cut_series(np.array([3.0]), 3.0) == [0]
    noise = np.random.default_rng(2).normal(size=300)
    assert cut_series(noise, 3.0) == [0]
    assert [min((abs(c - p) for c in cut_series(noise + 4 * (np.arange(300) >= 100) - 3 * (np.arange(300) >= 180), 3.0))) <= 2 for p in (100, 180)] == [True, True]


@pytest.mark.parametrize("scale", SCALES)
def test_balance_change_points(spark, data_dir, wide, scale):
    found = defaultdict(list)
    for r in insight.balance_change_points(spark, f"{data_dir}/{scale}").collect():
        found[r.hero].append(r)
    series = daily_means(wide[scale])
    assert found.keys() == series.keys()
    for hero, periods in found.items():
        days, before = list(series[hero]), None
        periods.sort(key=lambda r: r.period)
        assert [r.period for r in periods] == list(range(1, len(periods) + 1)) and sum(r.days for r in periods) == len(days)
        for r in periods:
            own, days = days[:r.days], days[r.days:]
            level = sum(series[hero][d] for d in own) / len(own)
            assert (own[0], own[-1]) == (r.first_day, r.last_day) and math.isclose(r.level, level)
            assert r.change is None if before is None else math.isclose(r.change, level - before, abs_tol=1e-9)
            before = level


@pytest.mark.parametrize("scale", SCALES)
def test_difficulty_in_force(spark, data_dir, wide, scale):
    folder = f"{data_dir}/{scale}"
    pages = defaultdict(list)
    for r in ingest.difficulty_history(spark, folder).collect():
        # The business zone is six hours behind UTC, with no summer time.
        pages[r.slug].append((r.fetched_at, r.page_id, (r.fetched_at - timedelta(hours=6)).date(), r.difficulty))
    keys = ["hero_id", "context_id", "scenario_id", "time_id"]
    result = insight.difficulty_in_force(spark, folder)
    found = result.collect()
    assert sorted(tuple(r[k] for k in keys) for r in found) == sorted(tuple(r[k] for k in keys) for r in wide[scale])
    for r in found:
        slug = r.hero.lower().replace(" ", "-").replace(":", "").replace(".", "")
        earlier = [p for p in pages[slug] if p[2] <= r.snapshot_date]
        assert (r.difficulty, r.read_on) == ((max(earlier)[3], max(earlier)[2]) if earlier else ("Media", None))
    assert len({r.difficulty for r in found}) > 1
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and plan.count("BroadcastNestedLoopJoin") <= 2


@pytest.mark.parametrize("scale", SCALES)
def test_period_quantiles(spark, data_dir, wide, scale, tmp_path):
    folder, out = f"{data_dir}/{scale}", str(tmp_path)
    insight.refresh_day_summaries(spark, folder, out)
    ranges = [(date(2025, 3, 5), date(2025, 3, 5)), (date(2020, 1, 1), date(2030, 1, 1)), (date(2020, 1, 1), date(2030, 1, 1)), (date(2024, 1, 1), date(2024, 2, 1))]
    every = insight.period_quantiles(spark, folder).collect()
    some = insight.period_quantiles(spark, folder, ranges, out).collect()
    months = {(r["snapshot_date"].year, r["snapshot_date"].month) for r in wide[scale] if r["role"] and r["win_rate"] is not None}
    assert len({(r.first_day, r.last_day) for r in every}) == len(months) + len({y for y, _ in months})
    assert len(some) == len({(r.first_day, r.last_day, r.role) for r in some})
    for r in every + some:
        rows = [x for x in wide[scale] if x["role"] == r.role and x["win_rate"] is not None and r.first_day <= x["snapshot_date"] <= r.last_day]
        n, rates = len(rows), [float(x["win_rate"]) for x in rows]
        assert r.rows == n and r.heroes == len({x["hero"] for x in rows})
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert sum(x < v for x in rates) <= (p + 0.01) * n and sum(x <= v for x in rates) >= (p - 0.01) * n


def test_new_facts_renew_only_their_days(spark, data_dir, wide, tmp_path):
    out, day = str(tmp_path), next(r["snapshot_date"] for r in wide["sf0.001"] if r["role"] and r["win_rate"] is not None)
    insight.refresh_day_summaries(spark, f"{data_dir}/sf0.001", out)
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if p.is_file()}
    insight.refresh_day_summaries(spark, f"{data_dir}/sf0.001", out, [day])
    changed = {p.parent.name for p in files if not p.exists() or p.stat().st_mtime_ns != files[p]}
    assert changed == {f"snapshot_date={day}"}
