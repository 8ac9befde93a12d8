"""Queries without a SQL statement, checked against plain-Python versions or round trips."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from statline.plans import api, dashboard, ingest, loads
from statline.session import scratch_root
from statline.sources.tables import read_table
from tests.test_extraction import reference_cells

SCALES = ["sf0.001", "odd"]


def wide_rows(spark, folder):
    return [r.asDict() for r in dashboard.star_join_rates(spark, folder).collect()]


def mean(values):
    vals = [float(v) for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


@pytest.mark.parametrize("scale", SCALES)
def test_kpi_labels(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    k = dashboard.kpi_summary(spark, folder).first()
    lab = dashboard.kpi_labels(spark, folder).first()
    assert lab.rows_label == f"{k.rows:,}"
    for value, label in ((k.mean_win, lab.mean_win_label), (k.mean_pick, lab.mean_pick_label)):
        want = None if value is None else \
            str(Decimal(repr(value)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) + "%"
        assert label == want
    assert lab.top_hero_label == (k.top_hero.upper() if k.top_hero else None)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quartiles_within_rank_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    values = defaultdict(list)
    for r in wide_rows(spark, folder):
        if r["role"] is not None and r["win_rate"] is not None:
            values[r["role"]].append(float(r["win_rate"]))
    for row in dashboard.approx_box_stats(spark, folder).collect():
        vals = sorted(values[row.role])
        n = len(vals)
        assert row.rows == n
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= p * n + 0.001 * n + 1e-9
            assert at_or_below >= p * n - 0.001 * n - 1e-9
        assert abs(row.mean - sum(vals) / n) < 1e-9
        sd = math.sqrt(sum((x - sum(vals) / n) ** 2 for x in vals) / n)
        assert abs(row.stddev - sd) < 1e-9


def test_approx_distinct_per_day(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = defaultdict(lambda: (0, set(), set()))
    for r in ingest.cleaned(spark, folder).collect():
        n, heroes, ctx = exact[r.snapshot_date]
        heroes.add(r.slug)
        ctx.add((r.platform, r.region, r.queue, r.tier))
        exact[r.snapshot_date] = (n + 1, heroes, ctx)
    rows = ingest.approx_distinct_heroes_per_day(spark, folder).collect()
    within = 0
    for r in rows:
        n, heroes, ctx = exact[r.snapshot_date]
        assert r.rows == n
        within += abs(r.heroes - len(heroes)) <= 0.05 * len(heroes) and \
            abs(r.contexts - len(ctx)) <= 0.05 * len(ctx)
    assert within >= 0.95 * len(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_radar_scores(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = wide_rows(spark, folder)
    regions = {r["region"] for r in rows if r["region"] is not None}

    def clamp(x):
        return min(100.0, max(0.0, x))

    want = {}
    for hero in ("Vantor", "Brannoc"):
        mine = [r for r in rows if r["hero"] == hero]
        mw, mp = mean(r["win_rate"] for r in mine), mean(r["pick_rate"] for r in mine)
        want[(hero, "win")] = 0.0 if mw is None else clamp((mw - 40) / 20 * 100)
        want[(hero, "pick")] = 0.0 if mp is None else clamp(mp / 25 * 100)
        for region in regions:
            m = mean(r["win_rate"] for r in mine if r["region"] == region)
            want[(hero, region)] = 50.0 if m is None else clamp((m - 40) / 20 * 100)
    got = {(r.hero, r.axis): r.score for r in dashboard.radar_scores(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("scale", SCALES)
def test_hero_report_card_matches_its_parts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = wide_rows(spark, folder)
    card = {r.hero: r for r in dashboard.hero_report_card(spark, folder).collect()}
    assert set(card) == {r["hero"] for r in rows if r["hero"] is not None}
    ranks = {r.hero: r.rank for r in dashboard.latest_day_leaderboard(spark, folder).collect()}
    change = {r.hero: r.change for r in dashboard.half_period_change(spark, folder).collect()}
    for hero, c in card.items():
        mine = [r for r in rows if r["hero"] == hero]
        assert c.mean_win == pytest.approx(mean(r["win_rate"] for r in mine), abs=1e-9) \
            if c.mean_win is not None else mean(r["win_rate"] for r in mine) is None
        pc = mean(r["win_rate"] for r in mine if r["platform"] == "PC")
        co = mean(r["win_rate"] for r in mine if r["platform"] == "Console")
        assert (c.gap is None) == (pc is None or co is None)
        if c.gap is not None:
            assert c.gap == pytest.approx(pc - co, abs=1e-9)
        assert c.latest_rank == ranks.get(hero)
        assert (c.change is None and hero not in change) or c.change == pytest.approx(change[hero])


@pytest.mark.parametrize("scale", SCALES)
def test_json_export_round_trip(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    out = scratch_root(spark, "json")
    records = api.export_latest_rates_json(spark, folder, out).collect()
    rows = api.latest_rates(spark, folder).collect()
    assert len(records) == len(rows)
    lines = [json.loads(x.value) for x in spark.read.text(out + "/latest_rates.json").collect()]
    assert len(lines) == len(rows)
    keyed = {(d["hero"], d["platform"], d["game_mode"], d["tier"], d["region"], d["map_name"]): d
             for d in lines}
    for r in rows:
        d = keyed[(r.hero, r.platform, r.game_mode, r.tier, r.region, r.map_name)]
        assert set(d) == {"hero", "role", "platform", "game_mode", "tier", "region", "map_name",
                          "win_rate", "pick_rate", "snapshot_date", "snapshot_time"}
        assert d["role"] == r.role and d["snapshot_date"] == r.snapshot_date.isoformat()
        for k in ("win_rate", "pick_rate"):
            assert (d[k] is None and getattr(r, k) is None) or Decimal(str(d[k])) == getattr(r, k)


@pytest.mark.parametrize("cap", [1000, 37, 1])
def test_cap_rows_per_day(spark, data_dir, cap):
    folder = f"{data_dir}/sf0.01"
    rows = wide_rows(spark, folder)
    roster = {r.hero: r.ordinal for r in read_table(spark, folder, "roster").collect()}
    per_day = defaultdict(list)
    for r in rows:
        per_day[r["snapshot_date"]].append(r)
    kept = defaultdict(list)
    for r in loads.cap_rows_per_day(spark, folder, cap).collect():
        kept[r.snapshot_date].append(r)
    for day, all_rows in per_day.items():
        mine = kept[day]
        assert len(mine) == min(cap, len(all_rows))
        pairs = defaultdict(list)
        for r in all_rows:
            pairs[(r["context_id"], r["scenario_id"])].append(r)
        taken = defaultdict(set)
        for r in mine:
            taken[(r.context_id, r.scenario_id)].add(r.hero_id)
        partial = [p for p in taken if len(taken[p]) < len(pairs[p])]
        assert len(partial) <= 1
        for p in partial:
            order = sorted(pairs[p], key=lambda r: (roster.get(r["hero"]) is None,
                                                    roster.get(r["hero"], 0), r["hero"], r["hero_id"]))
            assert taken[p] == {r["hero_id"] for r in order[:len(taken[p])]}


def test_reconciliation_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    key = ("snapshot_date", "slug", "platform", "region", "queue", "tier")
    pages = {}
    for r in sorted(ingest.extract_rate_cells(spark, folder).collect(), key=lambda r: r.page_id):
        pages.setdefault(tuple(r[k] for k in key), r)
    obs = {tuple(r[k] for k in key): r for r in ingest.cleaned(spark, folder).collect()}

    def differs(a, b):
        if a is None or b is None:
            return (a is None) != (b is None)
        return abs(float(a) - float(b)) > 0.005

    want = {}
    for k in set(pages) | set(obs):
        p, o = pages.get(k), obs.get(k)
        if o is None:
            want[k] = "page_only"
        elif p is None:
            want[k] = "observation_only"
        elif differs(p.win_rate, o.win_rate) or differs(p.pick_rate, o.pick_rate):
            want[k] = "value_diff"
    got = {tuple(r[k] for k in key): r.status
           for r in ingest.page_observation_reconciliation(spark, folder).collect()}
    assert got == want


def test_difficulty_history_matches_reference(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    labels = {"easy": "Facil", "medium": "Media", "hard": "Dificil"}
    pages = sorted((r for r in read_table(spark, folder, "roster_pages").collect() if r.html),
                   key=lambda r: (r.fetched_at, r.page_id))
    want, last = {}, {}
    for page in pages:
        found = {}
        for slot, _, text, _ in reference_cells(page.html):
            if slot.endswith("-difficulty") and len(slot) > len("-difficulty"):
                found[slot[: -len("-difficulty")]] = labels.get(" ".join(text.split()).lower(), "Media")
        for slug, diff in found.items():
            want[(page.page_id, slug)] = (diff, slug in last and last[slug] != diff)
            last[slug] = diff
    got = {(r.page_id, r.slug): (r.difficulty, r.changed)
           for r in ingest.difficulty_history(spark, folder).collect()}
    assert got == want


def test_refresh_hero_dimension_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    dim = {r.hero: r for r in read_table(spark, folder, "dim_hero").collect()}
    roster = sorted(read_table(spark, folder, "roster").collect(), key=lambda r: (r.ordinal, r.hero))
    diffs = {r.slug: r.difficulty for r in ingest.extract_difficulty(spark, folder).collect()}

    def slug(name):
        return name.lower().replace(" ", "-").replace(":", "").replace(".", "")

    incoming = {r.hero: diffs.get(slug(r.hero)) for r in roster}
    top = max(r.hero_id for r in dim.values())
    want = {}
    for h, r in dim.items():
        want[r.hero_id] = (h, r.role, incoming.get(h) or r.difficulty)
    for r in roster:
        if r.hero not in dim:
            top += 1
            want[top] = (r.hero, r.role, incoming[r.hero] or "Media")
    got = {r.hero_id: (r.hero, r.role, r.difficulty)
           for r in loads.refresh_hero_dimension(spark, folder).collect()}
    assert got == want


def test_extraction_audit_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = ingest.extract_rate_cells(spark, folder).collect()
    per_page = defaultdict(int)
    for r in rows:
        per_page[r.page_id] += 1
    for a in ingest.extraction_audit(spark, folder).collect():
        assert a.rows == per_page.get(a.page_id, 0)
        assert a.failed == (a.rows == 0)
