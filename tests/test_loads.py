"""Loads: idempotent reruns, restarts, stable ids and upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statline.plans import loads
from statline.session import scratch_root
from statline.sources.store import import_star_schema


class Stop(RuntimeError):
    pass


def snapshot(store):
    return {name: sorted(tuple(r) for r in store.read(name).collect())
            for name in ("dim_hero", "dim_time", "fact_rates")}


def test_rerun_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = import_star_schema(spark, root, scratch_root(spark, "t"))
    first = loads.daily_load(spark, root, warehouse=store.root).count()
    before = snapshot(store)
    assert first > 0
    assert loads.daily_load(spark, root, warehouse=store.root).count() == 0
    assert snapshot(store) == before


@pytest.mark.parametrize("stop_at", ["dimensions", "unmatched"])
def test_restart_ends_as_single_run(spark, data_dir, stop_at):
    root = f"{data_dir}/sf0.001"
    once = import_star_schema(spark, root, scratch_root(spark, "once"))
    loads.daily_load(spark, root, warehouse=once.root).count()
    broken = import_star_schema(spark, root, scratch_root(spark, "broken"))

    def hook(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        loads.daily_load(spark, root, warehouse=broken.root, on_step=hook)
    loads.daily_load(spark, root, warehouse=broken.root).count()
    assert snapshot(broken) == snapshot(once)


def test_existing_ids_never_change(spark, data_dir):
    root = f"{data_dir}/odd"
    store = import_star_schema(spark, root, scratch_root(spark, "ids"))
    old = {r.hero: r.hero_id for r in store.read("dim_hero").collect()}
    new = {r.hero: r.hero_id for r in loads.refresh_hero_dimension(spark, root, store.root).collect()}
    assert all(new[h] == i for h, i in old.items())
    added = [i for h, i in new.items() if h not in old]
    assert all(i > max(old.values()) for i in added)


def test_backfill_upsert_replaces_and_keeps(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = import_star_schema(spark, root, scratch_root(spark, "bf"))
    day = "2025-12-02"
    rows = loads.second_loader_backfill(spark, root, store.root, day, day, min_rows=1000)
    n_cells = rows.count()
    assert n_cells == 55 * 32 * 66
    facts = store.read("fact_rates").where(F.col("snapshot_date") == day)
    assert facts.count() == n_cells
    assert facts.select("hero_id", "context_id", "scenario_id", "time_id").distinct().count() == n_cells
    rates = facts.agg(F.min("win_rate"), F.max("win_rate"), F.min("pick_rate"), F.max("pick_rate")).first()
    assert 30 <= float(rates[0]) <= float(rates[1]) <= 70 and 0.5 <= float(rates[2]) <= float(rates[3]) <= 40
    again = loads.second_loader_backfill(spark, root, store.root, day, day, min_rows=1000)
    assert again.count() == 0
    empty = loads.second_loader_backfill(spark, root, store.root, "2025-12-05", "2025-12-04")
    assert empty.count() == 0


def test_catch_up_loads_once_and_keeps_ids(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = import_star_schema(spark, root, scratch_root(spark, "late"))
    old = {name: {tuple(r) for r in store.read(name).collect()} for name in ("dim_context", "dim_hero", "fact_rates")}
    assert loads.catch_up_load(spark, root, warehouse=store.root).count() > 0
    assert all(rows <= {tuple(r) for r in store.read(name).collect()} for name, rows in old.items())
    before = snapshot(store)
    assert loads.catch_up_load(spark, root, warehouse=store.root).count() == 0
    assert snapshot(store) == before


def test_daily_load_adds_unseen_contexts_and_scenarios(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = import_star_schema(spark, root, scratch_root(spark, "unseen"))
    day = loads._latest(loads.Tables(spark, root).raw_observations)
    contexts = store.read("dim_context")
    gone = contexts.where("tier <> 'All'").limit(1).first()["tier"]
    store.replace(contexts.where(F.col("tier") != gone).checkpoint(), "dim_context")
    named = loads.C.clean_observations(loads.Tables(spark, root).raw_observations).where(F.col("snapshot_date") == day)
    assert loads.daily_load(spark, root, warehouse=store.root).where(F.col("tier") == gone).count() == 0
    assert store.read("dim_context").where(F.col("tier") == gone).count() > 0 or named.where(F.col("tier") == gone).count() == 0


def test_loads_read_exported_tables_in_place(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = loads.managed(spark, root, None)
    before = store.read("fact_rates").count()
    day = store.read("fact_rates").where("snapshot_date is not null").first()["snapshot_date"]
    store.write_fact_days(store.read("fact_rates").where(F.col("snapshot_date") == day).checkpoint())
    assert store.read("fact_rates").count() == before
    assert not store.exists("dim_hero")
