"""Late observations in loaded days, against a plain-Python version over the same rows."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from statline.plans import loads
from statline.session import scratch_root
from statline.sources.store import Store, import_star_schema
from statline.sources.tables import read_table

MODES = {0: ["Quick Play"], 1: ["Competitive"]}


def text(value):
    return None if value is None else " ".join(value.split())


def late_cells(spark, folder) -> tuple[dict, int]:
    """The rates that late rows give to each cell, and how many keys have no cell."""
    rows = {name: read_table(spark, folder, name).collect() for name in ("raw_observations", "fact_rates", "dim_time", "roster", "dim_scenario")}
    dates = {r.time_id: r.snapshot_date for r in rows["dim_time"]}
    loaded = {dates.get(r.time_id) for r in rows["fact_rates"]}
    heroes, best = {}, {}
    for r in sorted(rows["roster"], key=lambda r: -r.ordinal):
        heroes[r.hero.lower().replace(" ", "-").replace(":", "").replace(".", "")] = r.hero
    for r in rows["raw_observations"]:
        if r.snapshot_date in loaded and (r.landed_at - timedelta(hours=6)).date() > r.snapshot_date and text(r.slug):
            if all(x is not None and math.isfinite(x) and 0 <= x <= 100 for x in (r.win_rate, r.pick_rate)):
                key = (r.snapshot_date, text(r.slug), text(r.platform), text(r.region), r.queue, r.tier)
                best[key] = min(best.get(key, (math.inf,)), (-r.batch_id, r.seq, r.win_rate, r.pick_rate))
    cells, left = {}, 0
    for (day, slug, platform, region, queue, tier), (_, _, *found) in best.items():
        if platform and region and slug in heroes and queue in MODES:
            for mode in MODES[queue]:
                for map_name in {r.map_name for r in rows["dim_scenario"]}:
                    cells[day, heroes[slug], platform, mode, tier, map_name, region] = tuple(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in found)
        else:
            left += 1
    return cells, left


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_rows_correct_loaded_days(spark, data_dir, scale):
    folder, target = f"{data_dir}/{scale}", scratch_root(spark, "late")
    import_star_schema(spark, folder, target)
    store = Store(spark, target)
    natural = ["snapshot_date", "hero", "platform", "game_mode", "tier", "map_name", "region"]

    def wide() -> dict:
        return {tuple(r[c] for c in natural): (r.win_rate, r.pick_rate) for r in loads._wide(store).collect()}

    before, dims = wide(), {name: set(map(tuple, store.read(name).collect())) for name in ("dim_hero", "dim_context", "dim_scenario", "dim_time")}
    cells, left = late_cells(spark, folder)
    found = {tuple(r[c] for c in natural): r for r in loads.late_correction_load(spark, folder, target).collect()}
    assert cells and found.keys() == {k for k, v in cells.items() if before.get(k) != v}
    for key, r in found.items():
        assert (r.win_rate, r.pick_rate) == cells[key]
        assert (r.old_win_rate, r.old_pick_rate) == before.get(key, (None, None)) and r.action == ("replaced" if key in before else "added")
    assert wide() == before | cells
    assert all(rows <= set(map(tuple, store.read(name).collect())) for name, rows in dims.items())
    reasons = [r.problem for r in store.read("late_not_loaded").collect()]
    assert len([p for p in reasons if p in ("no platform", "no region", "unknown slug", "unknown queue")]) == left and None not in reasons
    assert {r.snapshot_date for r in spark.read.parquet(store.path("corrected_summaries")).collect()} == {k[0] for k in found}
    assert loads.late_correction_load(spark, folder, target).count() == 0
