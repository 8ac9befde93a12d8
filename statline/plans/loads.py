"""Warehouse loads: dimension upkeep, the daily load, the backfill and the full day.

Load jobs read landed tables from a landing root and maintain a managed
warehouse (``Store``). Without an explicit warehouse, new and changed tables
and days go to a fresh folder below the session's checkpoint location, and all
others are read in place under the landing root, which is never modified.

Restarts: dimensions are replaced whole (write, then swap), dimensions are
written before facts, ids of existing keys never change, and a day's facts
are committed as one partition. A load stopped at any step and run again
therefore ends as if it had run once.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.calendar import (DAY_NAMES_EN, DAY_NAMES_ES, SNAPSHOT_TIME, business_date,
                                         day_name, is_weekend)
from statline.operators import catch_up as CU
from statline.operators import cleaning as C
from statline.operators import dimensions as D
from statline.operators import enrich as EN
from statline.operators import reports as R
from statline.operators.filters import DateLike, _as_date
from statline.operators.star import wide_rates
from statline.plans.ingest import BUSINESS_ZONE, CLEAN_CTE, _SLUG
from statline.session import scratch_root, stored
from statline.sources import pages as P
from statline.sources.store import DIMENSIONS, Store
from statline.sources.tables import Tables
from statline.streaming.incremental import latest_delivery, valid_rows

Step = Callable[[str], None]

LOADED_COLUMNS = ["hero", "platform", "game_mode", "tier", "map_name", "region", "snapshot_date",
                  "win_rate", "pick_rate"]


def managed(spark: SparkSession, root: str, warehouse: str | None) -> Store:
    if warehouse is None:
        return Store(spark, scratch_root(spark, "warehouse"), base=root)
    store = Store(spark, warehouse)
    store.recover()
    return store


def _latest(df: DataFrame, column: str = "snapshot_date") -> dt.date | None:
    return df.agg(F.max(column)).first()[0]


def _wide(store: Store) -> DataFrame:
    return wide_rates(store.read("fact_rates"), store.read("dim_hero"), store.read("dim_context"),
                      store.read("dim_scenario"), store.read("dim_time"))


def day_is_loaded(store: Store, day: dt.date) -> bool:
    """Whether any fact row's time id maps to ``day`` (a one-row probe)."""
    ids = store.read("dim_time").where(F.col("snapshot_date") == F.lit(day)).select("time_id")
    facts = store.read("fact_rates")
    if "snapshot_date" in facts.columns:
        facts = facts.where(F.col("snapshot_date") == F.lit(day))
    hit = facts.join(F.broadcast(ids), "time_id", "left_semi").limit(1)
    return len(hit.collect()) > 0


def _empty_loaded(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "hero string, platform string, game_mode string, tier string, "
                                     "map_name string, region string, snapshot_date date, "
                                     "win_rate decimal(5,2), pick_rate decimal(5,2)")


def load_day(spark: SparkSession, store: Store, observations: DataFrame, day: dt.date,
             roster: DataFrame, mode_queue: dict[str, int] = EN.MODE_QUEUE,
             on_step: Step | None = None) -> DataFrame:
    """Load one day of cleaned observations into the store; returns the loaded cells.

    The caller has already decided that the day is not loaded.
    """
    step = on_step or (lambda name: None)
    obs = observations.where(F.col("snapshot_date") == F.lit(day))
    dim_hero, fresh = D.add_missing_heroes(store.read("dim_hero"), roster)
    if fresh.limit(1).count():
        dim_hero = store.replace(dim_hero, "dim_hero")
    dim_time = D.load_time_dimension(store.read("dim_time"),
                                     spark.range(1).select(F.lit(day).alias("snapshot_date")))
    dim_time = store.replace(dim_time, "dim_time")
    step("dimensions")
    cells = EN.observation_cells(obs, roster, store.read("dim_context"), store.read("dim_scenario"),
                                 EN.mode_queue_table(spark, mode_queue))
    ids = (dim_time.where((F.col("snapshot_date") == F.lit(day)) & (F.col("snapshot_time") == SNAPSHOT_TIME))
           .select("time_id", "snapshot_date"))
    facts = (cells.join(dim_hero.select("hero", "hero_id"), "hero")
             .join(F.broadcast(ids), "snapshot_date")
             .select("hero_id", "context_id", "scenario_id", "time_id", "win_rate", "pick_rate",
                     "snapshot_date"))
    store.replace(EN.unmatched_slugs(obs, roster), "unmatched_slugs")
    step("unmatched")
    # The day's fact partition is written last: its commit marks the day loaded.
    store.write_fact_days(facts)
    step("facts")
    add_unseen(store, obs, day, roster, mode_queue)
    return (_wide(store).where(F.col("snapshot_date") == F.lit(day)).select(*LOADED_COLUMNS))


def add_unseen(store: Store, observations: DataFrame, day: dt.date, roster: DataFrame,
               mode_queue: dict[str, int] = EN.MODE_QUEUE) -> None:
    """Add the contexts and scenarios that the day's observations name and the dimensions lack.

    This comes after the day's facts, whose grid is the dimensions as they were. A load that broke
    off in between is completed by the next call for the day.
    """
    modes = EN.mode_queue_table(store.spark, mode_queue)
    rows = CU.with_hero(observations.where(F.col("snapshot_date") == F.lit(day)), roster, modes)
    cells = stored(CU.every_cell(rows.where("problem is null"), modes, store.read("dim_scenario"))
                   .select("hero", "snapshot_date", *CU.CONTEXT, *CU.SCENARIO))
    dims = {name: store.read(name) for name in DIMENSIONS}
    whole = CU.complete_dimensions(cells, roster, dims)
    for name in ("dim_context", "dim_scenario"):
        if whole[name].count() > dims[name].count():
            store.replace(whole[name], name)


LOADED_WITH_IDS = ["snapshot_date", "hero", "platform", "game_mode", "tier", "map_name", "region",
                   "hero_id", "context_id", "scenario_id", "time_id", "win_rate", "pick_rate"]


def catch_up_load(spark: SparkSession, root: str, warehouse: str | None = None,
                  mode_queue: dict[str, int] = EN.MODE_QUEUE) -> DataFrame:
    """Load every landed day without facts; heroes, contexts, scenarios and dates are added as needed.

    Returns the loaded cells with their ids. Clean rows that can't be loaded are written to
    ``not_loaded`` with the reason. Dimensions are written before facts and a day's facts at once,
    so a run that broke off is completed by the next; after a whole run the next loads nothing.
    """
    store = managed(spark, root, warehouse)
    cleaned = stored(C.clean_observations(Tables(spark, root).raw_observations))
    loaded = D.rows_per_date(store.read("fact_rates"), store.read("dim_time"))
    missing = cleaned.select("snapshot_date").distinct().join(loaded, "snapshot_date", "left_anti")
    # One value per calendar day.
    days = [r[0] for r in missing.where("snapshot_date is not null").collect()]
    modes, roster = EN.mode_queue_table(spark, mode_queue), store.read("roster")
    rows = CU.with_hero(cleaned.where(F.col("snapshot_date").isin(days)), roster, modes)
    cells = CU.every_cell(rows.where("problem is null"), modes, store.read("dim_scenario"))
    if days:
        store.replace(rows.where("problem is not null"), "not_loaded")
        dims = {name: store.read(name) for name in DIMENSIONS}
        whole = {name: stored(dim) for name, dim in CU.complete_dimensions(cells, roster, dims).items()}
        loaded_cells = stored(CU.with_ids(cells, whole).select(*LOADED_WITH_IDS))
        for name, dim in whole.items():
            store.replace(dim, name)
        store.write_fact_days(loaded_cells.select("hero_id", "context_id", "scenario_id", "time_id", "win_rate",
                                                  "pick_rate", "snapshot_date"))
        return loaded_cells
    return CU.with_ids(cells, {name: store.read(name) for name in DIMENSIONS}).select(*LOADED_WITH_IDS)


CORRECTED = LOADED_WITH_IDS + ["old_win_rate", "old_pick_rate", "action"]


def late_correction_load(spark: SparkSession, root: str, warehouse: str | None = None, zone: str = BUSINESS_ZONE,
                         mode_queue: dict[str, int] = EN.MODE_QUEUE) -> DataFrame:
    """Bring observations that landed after their day into days that were loaded before.

    Returns the facts that were added or whose rates changed, with the old rates. Late rows that can't be
    loaded are written to ``late_not_loaded`` with the reason, and the summary of every corrected day to
    ``corrected_summaries``. Facts are written last, so a run that broke off is repeated by the next one;
    after a whole run the next changes nothing.
    """
    store = managed(spark, root, warehouse)
    late = Tables(spark, root).raw_observations.where(business_date(F.col("landed_at"), zone) > F.col("snapshot_date"))
    late = late.join(D.rows_per_date(store.read("fact_rates"), store.read("dim_time")), "snapshot_date", "left_semi")
    modes, roster = EN.mode_queue_table(spark, mode_queue), store.read("roster")
    rows = stored(CU.with_hero(latest_delivery(valid_rows(late)), roster, modes))
    rejected = C.rejected_rows(late).distinct().withColumnRenamed("reject_reason", "problem")
    store.replace(rows.where("problem is not null").unionByName(rejected.select("problem", *C.OBS_KEY, "batch_id", "seq", *[C.to_rate(F.when(F.abs(c) <= 100, F.col(c))).alias(c) for c in ("win_rate", "pick_rate")]),
                                                                allowMissingColumns=True), "late_not_loaded")

    cells = stored(CU.every_cell(rows.where("problem is null"), modes, store.read("dim_scenario")))
    dims = {name: store.read(name) for name in DIMENSIONS}
    whole = {name: stored(dim) for name, dim in CU.complete_dimensions(cells, roster, dims).items()}
    new = CU.with_ids(cells, whole).select(*LOADED_WITH_IDS)
    ids = ["hero_id", "context_id", "scenario_id", "time_id"]
    facts = store.read("fact_rates").select(*ids, "snapshot_date", "win_rate", "pick_rate")
    old = facts.select(*ids, F.col("win_rate").alias("old_win_rate"), F.col("pick_rate").alias("old_pick_rate"), F.lit("replaced").alias("action"))
    same = F.col("win_rate").eqNullSafe(F.col("old_win_rate")) & F.col("pick_rate").eqNullSafe(F.col("old_pick_rate"))
    changed = new.join(old, ids, "left").where(F.col("action").isNull() | ~same)
    changed = stored(changed.withColumn("action", F.coalesce("action", F.lit("added"))).select(*CORRECTED))
    # One value per calendar day.
    days = [r[0] for r in changed.select("snapshot_date").distinct().collect()]
    if days:
        for name, dim in whole.items():
            store.replace(dim, name)
        kept = facts.where(F.col("snapshot_date").isin(days)).join(changed, ids, "left_anti")
        corrected = stored(kept.unionByName(changed.select(*kept.columns)))
        wide = wide_rates(corrected, *[whole[name] for name in ("dim_hero", "dim_context", "dim_scenario", "dim_time")])
        store.write_fact_days(R.day_summaries(wide), "corrected_summaries")
        store.write_fact_days(corrected)
    return changed


def daily_load(spark: SparkSession, root: str, warehouse: str | None = None,
               as_of: DateLike = None, mode_queue: dict[str, int] = EN.MODE_QUEUE,
               on_step: Step | None = None) -> DataFrame:
    """Load one day of cleaned raw observations; a day already loaded is skipped.

    ``as_of`` defaults to the latest snapshot date among the raw rows.
    """
    store = managed(spark, root, warehouse)
    raw = Tables(spark, root).raw_observations
    day = _as_date(as_of) or _latest(raw)
    if day is None:
        return _empty_loaded(spark)
    observations = stored(C.clean_observations(raw.where(F.col("snapshot_date") == F.lit(day))))
    if day_is_loaded(store, day):
        add_unseen(store, observations, day, store.read("roster"), mode_queue)
        return _empty_loaded(spark)
    return load_day(spark, store, observations, day, store.read("roster"), mode_queue, on_step)


def refresh_hero_dimension(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """New hero dimension from the roster and the latest gallery page, written before any load."""
    store = managed(spark, root, warehouse)
    t = Tables(spark, root)
    new = D.refresh_hero_dimension(store.read("dim_hero"), t.roster, P.extract_difficulty(t.roster_pages))
    return store.replace(new, "dim_hero")


def fill_null_role(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.fill_null_role(t.dim_hero, t.roster)


def load_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.load_time_dimension(t.dim_time, t.raw_observations.select("snapshot_date"))


def resolve_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Context and scenario ids for the combinations the cleaned observations need.

    Contexts: both game modes of the dimension crossed with the observed
    platforms and tiers; scenarios: the dimension's maps crossed with the
    observed regions. Each list holds distinct values only, so the products
    are bounded by those value counts.
    """
    t = Tables(spark, root)
    obs = C.clean_observations(t.raw_observations)
    modes = t.dim_context.select("game_mode").distinct()
    contexts = (obs.select("platform", "tier").distinct().crossJoin(modes)
                .select("platform", "game_mode", "tier"))
    maps = t.dim_scenario.select("map_name").distinct()
    scenarios = obs.select("region").distinct().crossJoin(maps).select("map_name", "region")
    ctx_map, _ = D.get_or_create(t.dim_context, contexts, ["platform", "game_mode", "tier"],
                                 "context_id")
    scen_map, _ = D.get_or_create(t.dim_scenario, scenarios, ["map_name", "region"], "scenario_id")
    return (ctx_map.select(F.lit("context").alias("kind"), F.col("platform").alias("attr1"),
                           F.col("game_mode").alias("attr2"), F.col("tier").alias("attr3"),
                           F.col("context_id").alias("id"), "is_new")
            .unionByName(scen_map.select(F.lit("scenario").alias("kind"),
                                         F.col("map_name").alias("attr1"),
                                         F.col("region").alias("attr2"),
                                         F.lit(None).cast("string").alias("attr3"),
                                         F.col("scenario_id").alias("id"), "is_new")))


def skip_loaded_dates(spark: SparkSession, root: str, start: DateLike = "2025-01-01",
                      end: DateLike = "2025-12-31", min_rows: int = 1) -> DataFrame:
    t = Tables(spark, root)
    return D.skip_loaded_dates(spark, t.fact_rates, t.dim_time, start, end, min_rows)


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Weekday names in both languages, weekend flag, month and year from each date."""
    d = F.col("snapshot_date")
    t = Tables(spark, root).dim_time
    en, es = day_name(d, DAY_NAMES_EN), day_name(d, DAY_NAMES_ES)
    return t.select("time_id", "snapshot_date", en.alias("day_en"), es.alias("day_es"),
                    is_weekend(d).alias("is_weekend"), F.month(d).alias("month"),
                    F.year(d).alias("year"),
                    F.coalesce((F.col("day_name") == en) | (F.col("day_name") == es), F.lit(False))
                    .alias("name_ok"))


def context_grid(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return EN.context_grid(t.dim_context, t.dim_scenario, t.roster)


def fuzzy_hero_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return EN.fuzzy_hero_lookup(t.dim_hero, t.roster)


def fill_from_baseline(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    """The day's full grid with unobserved cells filled from baselines (``as_of`` defaults to the latest day)."""
    t = Tables(spark, root)
    raw = t.raw_observations
    day = _as_date(as_of) or _latest(raw)
    obs = C.clean_observations(raw).where(F.col("snapshot_date") == F.lit(day))
    return EN.fill_from_baseline(obs, t.roster, t.hero_baselines, t.dim_context, t.dim_scenario,
                                 EN.mode_queue_table(spark))


def apply_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Every wide row re-rated from its baseline plus all matching adjustment rules."""
    t = Tables(spark, root)
    wide = wide_rates(t.fact_rates, t.dim_hero, t.dim_context, t.dim_scenario, t.dim_time)
    rules = t.rate_adjustments
    cells = wide.select("hero_id", "context_id", "scenario_id", "time_id", *EN.RULE_KEYS)
    rated = EN.rated_cells(cells, t.hero_baselines, rules, EN.rule_patterns(rules))
    return rated.select("hero_id", "context_id", "scenario_id", "time_id", "win_rate", "pick_rate",
                        "matched_rules")


def cap_rows_per_day(spark: SparkSession, root: str, cap: int = 1000) -> DataFrame:
    t = Tables(spark, root)
    wide = wide_rates(t.fact_rates, t.dim_hero, t.dim_context, t.dim_scenario, t.dim_time)
    return EN.cap_rows_per_day(wide, t.roster, cap)


def second_loader_backfill(spark: SparkSession, root: str, warehouse: str | None = None,
                           start: DateLike = "2025-12-02", end: DateLike = "2025-12-04",
                           min_rows: int = 1000) -> DataFrame:
    """Rate and upsert every cell of each date in [start, end] that has under ``min_rows`` facts.

    Cells are date x context x scenario x roster hero; rates are the hero's
    baseline plus all matching rules, clamped and rounded. New calendar rows
    carry Spanish day names. Facts are upserted on their four ids: for the
    touched dates the new rates replace stored ones and other stored rows
    stay. Writes the rows loaded per date beside the facts.
    """
    store = managed(spark, root, warehouse)
    fact, dim_time = store.read("fact_rates"), store.read("dim_time")
    plan = D.skip_loaded_dates(spark, fact, dim_time, start, end, min_rows)
    # The requested range is small; pin its dates so later steps do not
    # re-read dimension files that this job replaces.
    day_list = [r[0] for r in plan.where("to_load").select("snapshot_date").collect()]
    days = spark.createDataFrame([(d,) for d in sorted(day_list)], "snapshot_date date")
    if not day_list:
        return _empty_loaded(spark).select("snapshot_date", *[c for c in LOADED_COLUMNS
                                                              if c != "snapshot_date"])
    roster = store.read("roster")
    dim_hero, fresh = D.add_missing_heroes(store.read("dim_hero"), roster)
    if fresh.limit(1).count():
        dim_hero = store.replace(dim_hero, "dim_hero")
    dim_time = store.replace(D.load_time_dimension(dim_time, days, DAY_NAMES_ES), "dim_time")
    # Dates (the range) x contexts x scenarios x heroes: every factor is a
    # dimension or the requested range, so the grid is sized by them.
    grid = (days.crossJoin(store.read("dim_context").select("context_id", "platform", "game_mode", "tier"))
            .crossJoin(store.read("dim_scenario").select("scenario_id", "map_name", "region"))
            .crossJoin(roster.select("hero")))
    rules = store.read("rate_adjustments")
    rated = EN.rated_cells(grid, store.read("hero_baselines"), rules, EN.rule_patterns(rules))
    new_facts = (rated.join(dim_hero.select("hero", "hero_id"), "hero")
                 .join(dim_time.where(F.col("snapshot_time") == SNAPSHOT_TIME)
                       .select("time_id", "snapshot_date"), "snapshot_date")
                 .select("hero_id", "context_id", "scenario_id", "time_id", "win_rate", "pick_rate",
                         "snapshot_date"))
    upsert_facts(store, new_facts, days)
    store.replace(new_facts.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows")),
                  "backfill_runs")
    # One row per rated cell; stored rows of those days outside the grid are kept but not listed.
    return rated.select("snapshot_date", *[c for c in LOADED_COLUMNS if c != "snapshot_date"])


FACT_KEY = ["hero_id", "context_id", "scenario_id", "time_id"]


def upsert_facts(store: Store, new_facts: DataFrame, days: DataFrame) -> None:
    """Insert facts; on a four-id conflict the new rates win. Only touched dates are rewritten.

    The merged rows are checkpointed to the shared checkpoint folder before
    the partitions they came from are overwritten.
    """
    batch = new_facts.dropDuplicates(FACT_KEY)
    # One value per touched day, so that only these partitions are read.
    touched = [r[0] for r in days.distinct().collect()]
    old = store.read("fact_rates").where(F.col("snapshot_date").isin(touched))
    kept = old.join(batch.select(*FACT_KEY), FACT_KEY, "left_anti")
    merged = kept.select(*batch.columns).unionByName(batch)
    merged = stored(merged)
    store.write_fact_days(merged)


def daily_run(spark: SparkSession, root: str, warehouse: str | None = None,
              as_of: DateLike = None, on_step: Step | None = None) -> DataFrame:
    """The scheduled day: extract, cross-check, clean, refresh heroes, load, report, validate.

    Observations come from the landed stats pages (a page's id orders its
    deliveries). Returns one row per step with the rows it produced and
    whether it passed: a step must produce rows, but a day loaded before needs no new ones, and the
    cross-check only lists cells to look at. The run raises, after writing these rows, if a step failed.
    """
    step = on_step or (lambda name: None)
    store = managed(spark, root, warehouse)
    t = Tables(spark, root)
    pages = t.rate_pages
    day = _as_date(as_of) or _latest(pages)
    extracted = store.replace(P.extract_rate_cells(pages.where(F.col("snapshot_date") == F.lit(day))),
                              "extracted_observations")
    crosscheck = store.replace(P.crosscheck_cells(pages.where(F.col("snapshot_date") == F.lit(day))),
                               "extraction_crosscheck")
    step("extract")
    raw = extracted.select(F.col("page_id").alias("seq"), "snapshot_date", "slug", "platform",
                           "region", "queue", "tier", "win_rate", "pick_rate")
    kept = store.replace(C.clean_observations(raw), "clean_observations")
    step("clean")
    store.replace(D.refresh_hero_dimension(store.read("dim_hero"), t.roster,
                                           P.extract_difficulty(t.roster_pages)), "dim_hero")
    step("heroes")
    loaded, was_loaded = 0, day_is_loaded(store, day)
    if not was_loaded:
        loaded = load_day(spark, store, kept, day, t.roster, on_step=on_step).count()
    wide = _wide(store)
    summary = store.replace(R.daily_summary(wide, day), "daily_summary")
    store.replace(R.platform_gap(wide, day), "platform_gap")
    store.replace(R.role_ranking(wide, day), "role_ranking")
    checks = store.replace(R.validate_counts(R.rows_of_day(wide, day), summary), "load_checks")
    step("reports")
    rows_in, rows_kept = extracted.count(), kept.count()
    counts = [("extract", rows_in, rows_in > 0), ("crosscheck", crosscheck.count(), True),
              ("clean", rows_kept, rows_kept > 0), ("load", loaded, was_loaded or loaded > 0)]
    steps = spark.createDataFrame(counts, "check string, rows long, passed boolean")
    results = store.replace(steps.unionByName(checks.select("check", "rows", "passed")), "run_steps")
    R.raise_on_failure(results)
    return results


# ---- DuckDB statements of the same results, over views named like the tables ----

_MODE_QUEUE_VALUES = ", ".join(f"('{m}', {q})" for m, q in EN.MODE_QUEUE.items())
_ES = "['" + "', '".join(DAY_NAMES_ES) + "']"

# Roles filled from the roster where the dimension's role is null.
FILL_NULL_ROLE_SQL = """
SELECT h.hero_id, h.hero, coalesce(h.role, r.role) AS role, h.difficulty
FROM dim_hero h LEFT JOIN (SELECT hero, arg_min(role, ordinal) AS role FROM roster GROUP BY hero) r USING (hero)
"""

# The time dimension plus a row for every new raw snapshot date, ids by date.
LOAD_TIME_DIMENSION_SQL = f"""
WITH new AS (SELECT DISTINCT snapshot_date FROM raw_observations o
             WHERE snapshot_date IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM dim_time t WHERE t.snapshot_date = o.snapshot_date
                                          AND t.snapshot_time = '{SNAPSHOT_TIME}'))
SELECT time_id, snapshot_date, snapshot_time, day_name, month, year FROM dim_time
UNION ALL
SELECT (SELECT coalesce(max(time_id), 0) FROM dim_time) + row_number() OVER (ORDER BY snapshot_date),
       snapshot_date, '{SNAPSHOT_TIME}', dayname(snapshot_date), month(snapshot_date), year(snapshot_date)
FROM new
"""

# Fact rows of each day of 2025 and whether the day still needs loading.
SKIP_LOADED_DATES_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS snapshot_date
           FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
e AS (SELECT t.snapshot_date, count(*) AS n FROM fact_rates f JOIN dim_time t USING (time_id)
      GROUP BY t.snapshot_date)
SELECT d.snapshot_date, coalesce(e.n, 0) AS existing_rows, coalesce(e.n, 0) < 1 AS to_load
FROM d LEFT JOIN e USING (snapshot_date)
"""

# Calendar attributes derived from each date and the stored-name check.
CALENDAR_ATTRIBUTES_SQL = f"""
SELECT time_id, snapshot_date, dayname(snapshot_date) AS day_en, {_ES}[isodow(snapshot_date)] AS day_es,
       isodow(snapshot_date) >= 6 AS is_weekend, month(snapshot_date) AS month, year(snapshot_date) AS year,
       coalesce(day_name = dayname(snapshot_date) OR day_name = {_ES}[isodow(snapshot_date)], false) AS name_ok
FROM dim_time
"""

# The full product of the dimension value lists.
CONTEXT_GRID_SQL = """
SELECT h.hero, p.platform, g.game_mode, t.tier, r.region, m.map_name
FROM (SELECT DISTINCT hero FROM roster) h, (SELECT DISTINCT platform FROM dim_context) p,
     (SELECT DISTINCT game_mode FROM dim_context) g, (SELECT DISTINCT tier FROM dim_context) t,
     (SELECT DISTINCT region FROM dim_scenario) r, (SELECT DISTINCT map_name FROM dim_scenario) m
"""

_KEY = "lower(regexp_replace(strip_accents({c}), '[^A-Za-z0-9]', '', 'g'))"

# Dimension names matched to the roster by accent-free key, then containment.
FUZZY_HERO_LOOKUP_SQL = f"""
WITH n AS (SELECT hero_id, hero, {_KEY.format(c='hero')} AS k FROM dim_hero),
r AS (SELECT hero AS rh, ordinal, {_KEY.format(c='hero')} AS rk FROM roster),
e AS (SELECT hero_id, arg_min(rh, ordinal) AS rh, min(ordinal) AS o FROM n JOIN r ON k = rk
      WHERE k <> '' GROUP BY hero_id),
c AS (SELECT hero_id, arg_min(rh, ordinal) AS rh, min(ordinal) AS o FROM n JOIN r
        ON k <> '' AND rk <> '' AND (contains(k, rk) OR contains(rk, k))
      WHERE hero_id NOT IN (SELECT hero_id FROM e) GROUP BY hero_id)
SELECT n.hero_id, n.hero, coalesce(e.rh, c.rh) AS roster_hero, CAST(coalesce(e.o, c.o) AS INTEGER) AS ordinal,
       CASE WHEN e.rh IS NOT NULL THEN 'exact' WHEN c.rh IS NOT NULL THEN 'contains' ELSE 'default' END AS method
FROM n LEFT JOIN e USING (hero_id) LEFT JOIN c USING (hero_id)
"""

# Every wide row re-rated from baseline plus all matching rules.
APPLY_ADJUSTMENTS_SQL = f"""
WITH w AS (
  SELECT f.hero_id, f.context_id, f.scenario_id, f.time_id, h.hero, c.platform, c.game_mode,
         s.region, s.map_name, t.snapshot_date
  FROM fact_rates f JOIN dim_hero h USING (hero_id) JOIN dim_context c USING (context_id)
  JOIN dim_scenario s USING (scenario_id) JOIN dim_time t USING (time_id)),
m AS (
  SELECT w.hero_id, w.context_id, w.scenario_id, w.time_id, w.hero,
         coalesce(sum(a.win_delta), 0) AS wd, coalesce(sum(a.pick_delta), 0) AS pd, count(a.rule_id) AS n
  FROM w LEFT JOIN rate_adjustments a
    ON (a.hero IS NULL OR a.hero = w.hero) AND (a.platform IS NULL OR a.platform = w.platform)
   AND (a.region IS NULL OR a.region = w.region) AND (a.map_name IS NULL OR a.map_name = w.map_name)
   AND (a.game_mode IS NULL OR a.game_mode = w.game_mode)
   AND (a.snapshot_date IS NULL OR a.snapshot_date = w.snapshot_date)
  GROUP BY w.hero_id, w.context_id, w.scenario_id, w.time_id, w.hero)
SELECT m.hero_id, m.context_id, m.scenario_id, m.time_id,
       CAST(round(least(70, greatest(30, coalesce(b.win_rate, 50.0) + wd)), 1) AS DECIMAL(5,2)) AS win_rate,
       CAST(round(least(40, greatest(0.5, coalesce(b.pick_rate, 5.0) + pd)), 1) AS DECIMAL(5,2)) AS pick_rate,
       CAST(n AS INTEGER) AS matched_rules
FROM m LEFT JOIN hero_baselines b USING (hero)
"""

_GRID_OBS = f"""
, day AS (SELECT * FROM clean WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_observations)),
mq AS (SELECT * FROM (VALUES {_MODE_QUEUE_VALUES}) t(game_mode, queue))
"""

# The latest day's full grid, unobserved cells filled from baselines.
FILL_FROM_BASELINE_SQL = CLEAN_CTE + _GRID_OBS + f"""
, g AS (SELECT r.hero, {_SLUG.replace('hero', 'r.hero')} AS slug, c.platform, c.game_mode, c.tier, q.queue,
               s.map_name, s.region
        FROM roster r, dim_context c LEFT JOIN mq q USING (game_mode), dim_scenario s)
SELECT g.hero, g.platform, g.game_mode, g.tier, g.map_name, g.region,
       CASE WHEN d.slug IS NOT NULL THEN d.win_rate
            ELSE CAST(b.win_rate + CASE WHEN g.platform = 'PC' THEN 1.5 ELSE -1.5 END AS DECIMAL(5,2)) END AS win_rate,
       CASE WHEN d.slug IS NOT NULL THEN d.pick_rate ELSE b.pick_rate END AS pick_rate,
       d.slug IS NULL AS is_imputed
FROM g LEFT JOIN day d ON d.slug = g.slug AND d.platform = g.platform AND d.region = g.region
                      AND d.tier = g.tier AND d.queue = g.queue
LEFT JOIN hero_baselines b ON b.hero = g.hero
WHERE d.slug IS NOT NULL OR b.hero IS NOT NULL
"""

# Cells loaded for the latest raw snapshot date (nothing when that day is already loaded).
DAILY_LOAD_SQL = CLEAN_CTE + _GRID_OBS + f"""
, loaded AS (SELECT 1 FROM fact_rates f JOIN dim_time t USING (time_id)
             WHERE t.snapshot_date = (SELECT max(snapshot_date) FROM raw_observations))
SELECT r.hero, c.platform, c.game_mode, c.tier, s.map_name, s.region, d.snapshot_date, d.win_rate, d.pick_rate
FROM day d JOIN roster r ON {_SLUG.replace('hero', 'r.hero')} = d.slug
JOIN dim_context c ON c.platform = d.platform AND c.tier = d.tier
JOIN mq q ON q.game_mode = c.game_mode AND q.queue = d.queue
JOIN dim_scenario s ON s.region = d.region
WHERE NOT EXISTS (SELECT * FROM loaded)
"""

# Context and scenario ids for observed combinations; unseen ones numbered in sorted order.
RESOLVE_DIMENSION_KEYS_SQL = CLEAN_CTE + """
, ic AS (SELECT DISTINCT o.platform, m.game_mode, o.tier
         FROM (SELECT DISTINCT platform, tier FROM clean) o, (SELECT DISTINCT game_mode FROM dim_context) m),
oc AS (SELECT i.*, d.context_id AS id FROM ic i JOIN dim_context d
         ON i.platform IS NOT DISTINCT FROM d.platform AND i.game_mode IS NOT DISTINCT FROM d.game_mode
        AND i.tier IS NOT DISTINCT FROM d.tier),
nc AS (SELECT * FROM ic i WHERE NOT EXISTS (SELECT 1 FROM dim_context d
         WHERE i.platform IS NOT DISTINCT FROM d.platform AND i.game_mode IS NOT DISTINCT FROM d.game_mode
           AND i.tier IS NOT DISTINCT FROM d.tier)),
isc AS (SELECT DISTINCT m.map_name, o.region
        FROM (SELECT DISTINCT region FROM clean) o, (SELECT DISTINCT map_name FROM dim_scenario) m),
os AS (SELECT i.*, d.scenario_id AS id FROM isc i JOIN dim_scenario d
         ON i.map_name IS NOT DISTINCT FROM d.map_name AND i.region IS NOT DISTINCT FROM d.region),
ns AS (SELECT * FROM isc i WHERE NOT EXISTS (SELECT 1 FROM dim_scenario d
         WHERE i.map_name IS NOT DISTINCT FROM d.map_name AND i.region IS NOT DISTINCT FROM d.region))
SELECT 'context' AS kind, platform AS attr1, game_mode AS attr2, tier AS attr3, id, false AS is_new FROM oc
UNION ALL
SELECT 'context', platform, game_mode, tier, (SELECT max(context_id) FROM dim_context)
       + row_number() OVER (ORDER BY platform NULLS FIRST, game_mode NULLS FIRST, tier NULLS FIRST), true FROM nc
UNION ALL
SELECT 'scenario', map_name, region, NULL, id, false FROM os
UNION ALL
SELECT 'scenario', map_name, region, NULL, (SELECT max(scenario_id) FROM dim_scenario)
       + row_number() OVER (ORDER BY map_name NULLS FIRST, region NULLS FIRST), true FROM ns
"""

# Rated cells of the default backfill range (2025-12-02 to 2025-12-04) for days under 1000 rows.
SECOND_LOADER_BACKFILL_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS snapshot_date
           FROM range(DATE '2025-12-02', DATE '2025-12-05', INTERVAL 1 DAY)),
e AS (SELECT t.snapshot_date, count(*) AS n FROM fact_rates f JOIN dim_time t USING (time_id) GROUP BY 1),
days AS (SELECT d.snapshot_date FROM d LEFT JOIN e USING (snapshot_date) WHERE coalesce(e.n, 0) < 1000),
g AS (SELECT days.snapshot_date, c.platform, c.game_mode, c.tier, s.map_name, s.region, r.hero
      FROM days, dim_context c, dim_scenario s, roster r),
m AS (SELECT g.snapshot_date, g.platform, g.game_mode, g.tier, g.map_name, g.region, g.hero,
             coalesce(sum(a.win_delta), 0) AS wd, coalesce(sum(a.pick_delta), 0) AS pd
      FROM g LEFT JOIN rate_adjustments a
        ON (a.hero IS NULL OR a.hero = g.hero) AND (a.platform IS NULL OR a.platform = g.platform)
       AND (a.region IS NULL OR a.region = g.region) AND (a.map_name IS NULL OR a.map_name = g.map_name)
       AND (a.game_mode IS NULL OR a.game_mode = g.game_mode)
       AND (a.snapshot_date IS NULL OR a.snapshot_date = g.snapshot_date)
      GROUP BY g.snapshot_date, g.platform, g.game_mode, g.tier, g.map_name, g.region, g.hero)
SELECT m.snapshot_date, m.hero, m.platform, m.game_mode, m.tier, m.map_name, m.region,
       CAST(round(least(70, greatest(30, coalesce(b.win_rate, 50.0) + wd)), 1) AS DECIMAL(5,2)) AS win_rate,
       CAST(round(least(40, greatest(0.5, coalesce(b.pick_rate, 5.0) + pd)), 1) AS DECIMAL(5,2)) AS pick_rate
FROM m LEFT JOIN hero_baselines b USING (hero)
"""

# Every cell of the landed days without facts, with ids that continue the dimensions.
CATCH_UP_LOAD_SQL = CLEAN_CTE + f"""
, mq AS (SELECT * FROM (VALUES {_MODE_QUEUE_VALUES}) t(game_mode, queue)),
cell AS (SELECT d.snapshot_date, r.hero, r.ordinal, d.platform, q.game_mode, d.tier, m.map_name, d.region, d.win_rate, d.pick_rate
      FROM clean d JOIN roster r ON {_SLUG.replace('hero', 'r.hero')} = d.slug JOIN mq q ON q.queue = d.queue
      CROSS JOIN (SELECT DISTINCT map_name FROM dim_scenario WHERE map_name IS NOT NULL) m
      WHERE d.platform <> '' AND d.region <> ''
        AND d.snapshot_date NOT IN (SELECT t.snapshot_date FROM fact_rates JOIN dim_time t USING (time_id)
                                    WHERE t.snapshot_date IS NOT NULL)),
its_h AS (SELECT hero, min(hero_id) AS id FROM dim_hero GROUP BY hero UNION ALL
      SELECT hero, (SELECT max(hero_id) FROM dim_hero) + row_number() OVER (ORDER BY ordinal)
      FROM (SELECT DISTINCT hero, ordinal FROM cell WHERE hero NOT IN (SELECT hero FROM dim_hero))),
its_c AS (SELECT platform, game_mode, tier, min(context_id) AS id FROM dim_context GROUP BY ALL UNION ALL
      SELECT platform, game_mode, tier, (SELECT max(context_id) FROM dim_context)
             + row_number() OVER (ORDER BY platform NULLS FIRST, game_mode NULLS FIRST, tier NULLS FIRST)
      FROM (SELECT platform, game_mode, tier FROM cell EXCEPT SELECT platform, game_mode, tier FROM dim_context)),
its_s AS (SELECT map_name, region, min(scenario_id) AS id FROM dim_scenario GROUP BY ALL UNION ALL
      SELECT map_name, region, (SELECT max(scenario_id) FROM dim_scenario) + row_number() OVER (ORDER BY map_name, region)
      FROM (SELECT map_name, region FROM cell EXCEPT SELECT map_name, region FROM dim_scenario)),
its_t AS (SELECT snapshot_date, min(time_id) AS id FROM dim_time WHERE snapshot_time = '{SNAPSHOT_TIME}' GROUP BY ALL UNION ALL
      SELECT snapshot_date, (SELECT max(time_id) FROM dim_time) + row_number() OVER (ORDER BY snapshot_date)
      FROM (SELECT snapshot_date FROM cell EXCEPT SELECT snapshot_date FROM dim_time WHERE snapshot_time = '{SNAPSHOT_TIME}'))
SELECT cell.snapshot_date, cell.hero, cell.platform, cell.game_mode, cell.tier, cell.map_name, cell.region, its_h.id AS hero_id,
       its_c.id AS context_id, its_s.id AS scenario_id, its_t.id AS time_id, cell.win_rate, cell.pick_rate
FROM cell JOIN its_h USING (hero) JOIN its_t USING (snapshot_date)
JOIN its_s ON its_s.map_name = cell.map_name AND its_s.region = cell.region
JOIN its_c ON its_c.platform = cell.platform AND its_c.game_mode = cell.game_mode AND its_c.tier IS NOT DISTINCT FROM cell.tier
"""
