"""Dashboard results whose rules have many clauses, each worked out in plain Python from the wide rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from statline.operators.filters import Filters
from statline.plans import dashboard
from statline.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


def means(rows, key, column="win_rate") -> dict:
    """Exact means in hundredths, so that equal ones compare equal."""
    out = defaultdict(list)
    for r in rows:
        if r[column] is not None:
            out[key(r)].append(int(r[column] * 100))
    return {k: sum(v) / len(v) / 100 for k, v in out.items()}


def near(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def places(values: dict) -> dict:
    return {h: i for i, h in enumerate(sorted(values, key=lambda h: (-values[h], h)), 1)}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("tier", [None, "Gold"])
def test_competitive_tier_ranking(spark, data_dir, wide, scale, tier):
    rows = [r for r in wide[scale] if r["game_mode"] == "Competitive" and r["tier"] != "All"]
    win, pick = (means(rows, lambda r: (r["tier"], r["hero"]), c) for c in ("win_rate", "pick_rate"))
    overall, roles = places(means(rows, lambda r: r["hero"])), {r["hero"]: r["role"] for r in rows}
    found = dashboard.competitive_tier_ranking(spark, f"{data_dir}/{scale}", Filters(game_mode="Competitive", tier=tier)).collect()
    assert {(r.tier, r.hero) for r in found} == {k for k in win if tier in (None, k[0])}
    for r in found:
        here = {h: v for (t, h), v in win.items() if t == r.tier}
        assert near(r.mean_win, here[r.hero]) and near(r.mean_pick, pick.get((r.tier, r.hero))) and r.role == roles[r.hero]
        assert (r.tier_rank, r.overall_rank) == (places(here)[r.hero], overall[r.hero])
        assert r.role_rank == (None if r.role is None else places({h: v for h, v in here.items() if roles[h] == r.role})[r.hero])


@pytest.mark.parametrize("scale", SCALES)
def test_overview_page(spark, data_dir, wide, scale):
    folder = f"{data_dir}/{scale}"
    combat = [r.asDict() for r in dashboard.star_join_combat(spark, folder).collect()]
    both = wide[scale] + combat
    win = means(wide[scale], lambda r: r["hero"])
    wanted = {("kpi", "samples"): (len(both), None), ("kpi", "days"): (len({r["snapshot_date"] for r in both}), None)}
    for item, column in (("mean_win", "win_rate"), ("mean_pick", "pick_rate")):
        wanted["kpi", item] = (means(wide[scale], lambda r: 0, column).get(0), None)
    wanted |= {("top_heroes", h): (win[h], i) for h, i in places(win).items() if i <= 10}
    wanted |= {("roles", role): (n, None) for role, n in Counter(r["role"] for r in both).items() if role}
    found = {(r.panel, r.item): (r.value, r.rank) for r in dashboard.overview_page(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    assert all(near(found[k][0], v) and found[k][1] == rank for k, (v, rank) in wanted.items())


@pytest.mark.parametrize("scale", SCALES)
def test_patches(spark, data_dir, wide, scale):
    folder = f"{data_dir}/{scale}"
    patches = [p for p in read_table(spark, folder, "patches").collect() if p.released_on]
    releases = sorted({p.released_on for p in patches})

    def between(start, end):
        return [r for r in wide[scale] if start <= r["snapshot_date"] < end]

    periods = dict(zip([None, *releases], [between(a, b) for a, b in zip([date.min, *releases], [*releases, date.max])]))
    earlier = dict(zip(releases, [None, *releases[:-1]]))

    found = {(r.patch_id, r.hero): r for r in dashboard.patch_comparison(spark, folder).collect()}
    assert found.keys() == {(p.patch_id, r["hero"]) for p in patches for r in periods[p.released_on] + periods[earlier[p.released_on]]}
    for p in patches:
        sides = [[means(periods[d], lambda r: r["hero"], c) for d in (earlier[p.released_on], p.released_on)] for c in ("win_rate", "pick_rate")]
        for (patch, hero), r in found.items():
            if patch == p.patch_id:
                for (before, after), got in zip(sides, ((r.win_before, r.win_after, r.win_change), (r.pick_before, r.pick_after, r.pick_change))):
                    a, b = before.get(hero), after.get(hero)
                    assert near(got[0], a) and near(got[1], b) and near(got[2], None if a is None or b is None else b - a)

    leaders, wanted, last = {}, {}, None
    for day in releases:
        rows = periods[day]
        if not rows:
            continue
        now = {}
        for dimension in ("platform", "region", "tier", "map_name"):
            win, pick = (means(rows, lambda r: (r[dimension], r["hero"]), c) for c in ("win_rate", "pick_rate"))
            for value in {v for v, _ in win}:
                bars = [fmean(v for (x, _), v in m.items() if x == value) for m in (win, pick)]
                now |= {(dimension, value, h): True for (x, h), v in win.items() if x == value and v > bars[0] + 1e-9 and pick.get((x, h), -1) > bars[1] + 1e-9}
        patch = max(p.patch_id for p in patches if p.released_on == day)
        wanted |= {(patch, *k): None if last is None else k not in leaders for k in now}
        leaders, last = now, day
    assert {(r.patch_id, r.dimension, r.value, r.hero): r.is_new for r in dashboard.patch_meta_evolution(spark, folder).collect()} == wanted


@pytest.mark.parametrize("scale", SCALES)
def test_warehouse_audit(spark, data_dir, scale):
    t = {name: [tuple(r) for r in read_table(spark, f"{data_dir}/{scale}", name).collect()] for name in ("fact_rates", "fact_combat", "dim_hero", "dim_context", "dim_scenario", "dim_time")}
    wanted, days = {}, {r[0]: r[1] for r in t["dim_time"]}
    for fact in ("fact_rates", "fact_combat"):
        for i, name in enumerate(("hero", "context", "scenario", "time")):
            ids = {r[0] for r in t[f"dim_{name}"]}
            wanted[f"orphan_{name}", fact] = sum(r[i] not in ids for r in t[fact])
    for table, first, end in (("fact_rates", 0, 4), ("fact_combat", 0, 4), ("dim_hero", 1, 2), ("dim_context", 1, 4), ("dim_scenario", 1, 3), ("dim_time", 1, 3)):
        wanted["repeated_key", table] = len(t[table]) - len({r[first:end] for r in t[table]})
    wanted["bad_value", "fact_rates"] = sum(any(x is None or not 0 <= x <= 100 for x in r[4:6]) for r in t["fact_rates"])
    wanted["bad_value", "fact_combat"] = sum(any(x is not None and not 0 <= x < math.inf for x in r[4:8]) for r in t["fact_combat"])
    seen = {days[r[3]] for r in t["fact_rates"] if r[3] in days}
    wanted["missing_day", "fact_rates"] = (max(seen) - min(seen)).days + 1 - len(seen) if seen else 0
    found = dashboard.warehouse_audit(spark, f"{data_dir}/{scale}").collect()
    assert {(r.check, r.table): r.failing for r in found} == wanted and all(r.passed == (r.failing == 0) for r in found)
