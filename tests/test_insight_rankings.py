"""Rankings, intervals, forecasts and checks of deliveries against plain-Python versions of their definitions."""

from __future__ import annotations

import itertools
import math
import statistics
import unicodedata
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from statline.operators.drift import delivery_drift
from statline.operators.effects import patch_effects
from statline.operators.seasonal import forecast_week
from statline.operators.slug_repair import repair_slugs
from statline.plans import ingest, insight
from statline.sources.tables import SCHEMAS, read_table
from tests.test_insight import SCALES, daily_means


def rates(rows, key, column="win_rate") -> dict:
    out = defaultdict(list)
    for r in rows:
        if r[column] is not None:
            out[key(r)].append(float(r[column]))
    return out


def close(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def shrunk(groups: dict) -> dict:
    k, n_all, every = len(groups), sum(map(len, groups.values())), [x for v in groups.values() for x in v]
    g, means = statistics.fmean(every), {h: statistics.fmean(v) for h, v in groups.items()}
    w = sum((x - means[h]) ** 2 for h, v in groups.items() for x in v) / (n_all - k) if n_all > k else None
    below = n_all - sum(len(v) ** 2 for v in groups.values()) / n_all
    if w is None or not below:
        return means
    b = max(0.0, (sum(len(v) * (means[h] - g) ** 2 for h, v in groups.items()) - (k - 1) * w) / below)
    return {h: g + (means[h] - g) * b / (b + w / len(v)) if b + w / len(v) else means[h] for h, v in groups.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_shrunk_ranking(spark, data_dir, wide, scale):
    found = sorted(insight.shrunk_ranking(spark, f"{data_dir}/{scale}").collect())
    wins, picks = rates(wide[scale], lambda r: r["hero"]), rates(wide[scale], lambda r: r["hero"], "pick_rate")
    win, pick = shrunk(wins), shrunk(picks)
    order = sorted(win, key=lambda h: (-round(win[h], 9), h))
    assert [(r.ranking, r.hero) for r in found] == list(enumerate(order, 1))
    bar, bar_pick = statistics.fmean(win.values()), statistics.fmean(pick[h] for h in win if h in pick)
    for r in found:
        assert r.rows == len(wins[r.hero]) and close(r.mean_win, statistics.fmean(wins[r.hero]))
        assert close(r.shrunk_win, win[r.hero]) and close(r.shrunk_pick, pick.get(r.hero))
        assert r.overpowered == (win[r.hero] > bar and pick.get(r.hero, -1) > bar_pick)


def test_shrinking_needs_more_than_one_hero(spark):
    one = spark.createDataFrame([("A", 50, 5), ("A", 51, None)], "hero string, w int, p int").selectExpr("hero", "cast(w as decimal(5,2)) win_rate", "cast(p as decimal(5,2)) pick_rate")
    from statline.operators.shrinkage import shrunk_ranking
    assert [tuple(r) for r in shrunk_ranking(one).collect()] == [(1, "A", 2, 50.5, 50.5, 5.0, False)]


@pytest.mark.parametrize("scale", SCALES)
def test_undominated_heroes(spark, data_dir, wide, scale):
    key = lambda r: (r["platform"], r["region"], r["tier"], r["hero"])
    wins, picks = rates(wide[scale], key), rates(wide[scale], key, "pick_rate")
    slices = defaultdict(dict)
    for k in wins:
        if len(wins[k]) > 1 and k in picks:
            slices[k[:3]][k[3]] = tuple(round(x, 9) for x in (statistics.fmean(wins[k]), statistics.fmean(picks[k]), -statistics.stdev(wins[k])))
    wanted = {(*s, h) for s, heroes in slices.items() for h, v in heroes.items() if not any(o != v and all(a >= b for a, b in zip(o, v)) for o in heroes.values())}
    found = insight.undominated_heroes(spark, f"{data_dir}/{scale}").collect()
    assert {tuple(r)[:4] for r in found} == wanted and len(found) == len(wanted)
    for r in found:
        assert all(close(round(a, 9), b) for a, b in zip((r.mean_win, r.mean_pick, -r.spread), slices[tuple(r)[:3]][r.hero]))


@pytest.mark.parametrize("scale", SCALES)
def test_meta_leader_cube(spark, data_dir, wide, scale):
    filters, sums = ["platform", "region", "tier", "map_name", "role"], defaultdict(lambda: defaultdict(list))
    for r in wide[scale]:
        if r["win_rate"] is not None:
            for kept in itertools.product((True, False), repeat=5):
                if not (kept[4] and r["role"] is None):
                    sums[tuple(r[f] if k else None for f, k in zip(filters, kept))][r["hero"]].append(int(r["win_rate"] * 100))
    found = {tuple(r)[:5]: r for r in insight.meta_leader_cube(spark, f"{data_dir}/{scale}").collect()}
    assert found.keys() == sums.keys()
    for setting, heroes in sums.items():
        (mean, hero), *rest = sorted((-sum(v) / len(v), h) for h, v in heroes.items())
        r = found[setting]
        assert (r.hero, r.rows, r.heroes) == (hero, len(heroes[hero]), len(heroes))
        assert close(r.mean_win, -mean / 100) and close(r.lead, (rest[0][0] - mean) / 100 if rest else None)


@pytest.mark.parametrize("scale", SCALES)
def test_patch_effect_interval(spark, data_dir, wide, scale):
    folder = f"{data_dir}/{scale}"
    found = insight.patch_effect_interval(spark, folder).collect()
    patches = [r for r in read_table(spark, folder, "patches").collect() if r.released_on]
    releases = sorted({p.released_on for p in patches})
    wanted = 0
    for p in patches:
        i = releases.index(p.released_on)
        start, end = (releases[i - 1] if i else date.min), (releases[i + 1] if i + 1 < len(releases) else date.max)
        sides = [rates([r for r in wide[scale] if a <= r["snapshot_date"] < b], lambda r: r["hero"]) for a, b in ((start, p.released_on), (p.released_on, end))]
        wanted += len(sides[0].keys() & sides[1].keys())
        for r in found:
            if r.patch_id == p.patch_id:
                assert close(r.change, statistics.fmean(sides[1][r.hero]) - statistics.fmean(sides[0][r.hero]))
                assert (r.low is None) == (r.high is None) == (r.clear is None) == (min(r.days_before, r.days_after) < 5)
                assert r.low is None or (r.low <= r.high and r.clear == (r.low > 0 or r.high < 0))
    assert len(found) == wanted


def made_up_effect(seed: int, effect: float) -> list[tuple]:
    """Two periods of 40 made-up days; the second one is better by the effect."""
    rng = np.random.default_rng(seed)
    return [(f"h{seed}", date(2025, 1, 1) + timedelta(days=d), round(float(50 + rng.normal() * 2 + effect * (d >= 40)), 2)) for d in range(80) for _ in range(rng.integers(1, 4))]


def test_intervals_cover_a_planted_effect_and_are_repeatable(spark):
    patches = spark.createDataFrame([(1, "1.0", date(2025, 2, 10))], SCHEMAS["patches"])
    rows = [r for seed in range(150) for r in made_up_effect(seed, 1.5)]
    table = spark.createDataFrame(rows, "hero string, snapshot_date date, win double").selectExpr("hero", "snapshot_date", "cast(win as decimal(5,2)) win_rate")
    found = {r.hero: r for r in patch_effects(table, patches).collect()}
    assert 0.88 <= sum(r.low <= 1.5 <= r.high for r in found.values()) / 150 <= 0.99
    again = {r.hero: r for r in patch_effects(table.orderBy("win_rate").repartition(5), patches).collect()}
    assert found == again
    # Bounds hold the middle of many other redraws.
    days = defaultdict(list)
    for _, d, w in made_up_effect(3, 1.5):
        days[d].append(w)
    rng, sides = np.random.default_rng(9), [[days[d] for d in sorted(days) if (d >= date(2025, 2, 10)) == after] for after in (False, True)]
    drawn = np.array([np.subtract(*[np.mean(np.concatenate([s[i] for i in rng.integers(0, 40, 40)])) for s in reversed(sides)]) for _ in range(4000)])
    assert 0.01 < np.mean(drawn < found["h3"].low) < 0.04 and 0.01 < np.mean(drawn > found["h3"].high) < 0.04


def week_of(values, gaps=()) -> pd.DataFrame:
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(len(values))]
    rows = [("h", d, float(v)) for i, (d, v) in enumerate(zip(days, values)) if i not in gaps]
    return forecast_week(pd.DataFrame(rows, columns=["hero", "snapshot_date", "mean_win"]))


def test_forecasts_continue_what_is_certain():
    constant = week_of([51.37] * 40, gaps=(3, 17, 18))
    assert (constant[["forecast", "low", "high"]] == 51.37).all(axis=None) and (constant["past_error"] == 0).all()
    pattern = [50, 51, 49, 52, 50.5, 55, 47]
    assert np.abs(week_of(pattern * 8)["forecast"].to_numpy() - pattern).max() < 0.1
    noise = np.random.default_rng(4).normal(size=60) + np.tile(pattern, 9)[:60]
    a, b = week_of(noise), week_of(noise + 7)
    assert np.allclose(b[["forecast", "low", "high"]], a[["forecast", "low", "high"]] + 7)


@pytest.mark.parametrize("scale", SCALES)
def test_seasonal_forecast(spark, data_dir, wide, scale):
    series = {h: d for h, d in daily_means(wide[scale]).items() if len(d) >= 28}
    found = insight.seasonal_forecast(spark, f"{data_dir}/{scale}").collect()
    assert sorted((r.hero, r.h, r.snapshot_date) for r in found) == sorted((h, k, max(d) + timedelta(days=k)) for h, d in series.items() for k in range(1, 8))
    assert all(r.low <= r.forecast <= r.high for r in found)
    if series:
        plain = [statistics.fmean(abs(v[i] - statistics.fmean(v[:i])) for i in range(len(v) - 14, len(v))) for v in (list(d.values()) for d in series.values())]
        assert statistics.fmean(r.past_error for r in found) <= 1.1 * statistics.fmean(plain)


def distance(own, earlier) -> float:
    points = np.unique(own + earlier)
    return max(abs(np.searchsorted(sorted(own), points, "right") / len(own) - np.searchsorted(sorted(earlier), points, "right") / len(earlier)))


def test_delivery_drift(spark):
    rng, rows = np.random.default_rng(5), []
    for day in range(12):
        for i in range(60):
            # The ninth delivery is made up to come from another source.
            win, pick = float(rng.normal() + 50 + 3 * (day == 8)), float(rng.integers(0, 5))
            rows.append((day * 60 + i, datetime(2025, 1, 1 + day, 12), [win, None, float("nan"), -1.0][0 if i > 3 else i], pick if day else None))
    table = spark.createDataFrame(rows + rows[5:20], "seq long, landed_at timestamp, win_rate double, pick_rate double").repartition(7)
    found = {(r.measure, r.landing_date): r for r in delivery_drift(table, "America/Merida").collect()}
    assert len(found) == 24
    for (measure, day), r in found.items():
        values = [[x[2 + (measure == "pick_rate")] for x in rows if keep(x[1].date())] for keep in (lambda d: d == day, lambda d: d < day)]
        own, earlier = ([v for v in side if v is not None and math.isfinite(v)] for side in values)
        assert (r.rows, r.earlier_rows) == (len(own), len(earlier))
        assert close(r.distance, distance(own, earlier) if own and earlier else None)
        assert r.drifted == (None if r.distance is None else r.distance > 1.63 * math.sqrt(1 / len(own) + 1 / len(earlier)))
    assert [d.day for (m, d), r in sorted(found.items()) if m == "win_rate" and r.drifted] == [9]


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_drift_of_all_observations(spark, data_dir, scale):
    raw = {r.seq: r for r in read_table(spark, f"{data_dir}/{scale}", "raw_observations").collect()}
    found = insight.delivery_drift(spark, f"{data_dir}/{scale}").collect()
    for r in sorted(found)[::40]:
        sides = [[getattr(x, r.measure) for x in raw.values() if keep((x.landed_at - timedelta(hours=6)).date())] for keep in (lambda d: d == r.landing_date, lambda d: d < r.landing_date)]
        own, earlier = ([v for v in side if v is not None and math.isfinite(v)] for side in sides)
        assert (r.rows, r.earlier_rows) == (len(own), len(earlier)) and close(r.distance, distance(own, earlier) if own and earlier else None)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_slug_repair(spark):
    heroes = ["Lúmen", "Mé.Ra", "Ana", "Ada", "Brannoc", "Juniper Ash", "X"]
    slugs = ["lumen", "LÚMEN", unicodedata.normalize("NFD", "lúmen"), "aia", "an", "branoc", "brannocks", "brannocked", "juniper-hsa", "juniper--ash", "", "z", "zz", "q" * 5000, "ana-ada"]
    roster = spark.createDataFrame([(i, h, "tank") for i, h in enumerate(heroes)], SCHEMAS["roster"])
    found = {r.slug: r for r in repair_slugs(spark.createDataFrame([(s, 1) for s in slugs], "slug string, rows long"), roster).collect()}
    assert found.keys() == set(slugs)
    plain = lambda t: unicodedata.normalize("NFC", t.lower())
    names = [plain(h.lower().replace(" ", "-").replace(".", "")) for h in heroes]
    for slug, r in found.items():
        away = [edits(plain(slug), n) for n in names]
        best = min(away)
        assert (r.hero, r.edits, r.candidates) == ((heroes[away.index(best)], best, away.count(best)) if best <= 2 else (None, None, 0))


def test_clear_proposals_resolve_slugs(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    repaired = {r.slug: r for r in insight.slug_repair(spark, folder, str(tmp_path)).collect()}
    assert repaired.keys() == {r.slug for r in ingest.unmatched_slugs(spark, folder).collect()}
    aliases = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/slug_aliases.parquet").collect()]
    resolved = {r.slug: (r.hero, r.via) for r in ingest.hero_slug_resolution(spark, folder, aliases).collect()}
    assert aliases and all(resolved[s] == (r.hero, "alias") for s, r in repaired.items() if r.candidates == 1)
