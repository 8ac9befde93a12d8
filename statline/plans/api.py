"""Read queries of the rates service, and the JSON export of the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.operators import combat as CB
from statline.operators import lookups as L
from statline.operators.filters import NO_FILTERS, DateLike, Filters
from statline.plans.warehouse import WIDE_CTE, combined_rows, wide_combat_rows, wide_rows
from statline.session import scratch_root
from statline.sources.sinks import export_json_lines, to_json_records
from statline.sources.tables import Tables

DEFAULT_HERO = "Vantor"


def latest_slice(spark: SparkSession, root: str) -> dict:
    """Platform, region and map of the latest snapshot's first slice in name order.

    Used when a slice query is called without them; the lookup returns one
    aggregated row to the driver.
    """
    from pyspark.sql import functions as F

    t = Tables(spark, root)
    rows = L.latest_snapshot(wide_rows(spark, root), t.fact_rates, t.dim_time)
    names = ["platform", "region", "map_name"]
    best = (rows.select(*names).distinct()
            .orderBy(*[F.col(c).asc_nulls_last() for c in names]).limit(1).collect())
    if not best:
        return {"platform": "PC", "region": "Americas", "map_name": ""}
    return {k: best[0][k] for k in ("platform", "region", "map_name")}


def _fill(spark, root, **given):
    missing = [k for k, v in given.items() if v is None]
    if missing:
        found = latest_slice(spark, root)
        given.update({k: found[k] for k in missing})
    return given


def list_heroes(spark: SparkSession, root: str, role: str | None = None) -> DataFrame:
    return L.list_heroes(Tables(spark, root).dim_hero, role)


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return L.list_snapshots(Tables(spark, root).dim_time)


def list_maps(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    return L.list_maps(Tables(spark, root).dim_scenario, region)


def latest_rates(spark: SparkSession, root: str, platform: str | None = None,
                 region: str | None = None, map_name: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return L.latest_rates(wide_rows(spark, root), t.fact_rates, platform, region, map_name,
                          t.dim_time)


def top_win_rate(spark: SparkSession, root: str, limit: int = 10, platform: str | None = None,
                 region: str | None = None, map_name: str | None = None) -> DataFrame:
    p = _fill(spark, root, platform=platform, region=region, map_name=map_name)
    t = Tables(spark, root)
    return L.top_win_rate(wide_rows(spark, root), t.fact_rates, limit, dim_time=t.dim_time, **p)


def top_pick_rate(spark: SparkSession, root: str, limit: int = 10, platform: str | None = None,
                  region: str | None = None, map_name: str | None = None) -> DataFrame:
    p = _fill(spark, root, platform=platform, region=region, map_name=map_name)
    t = Tables(spark, root)
    return L.top_pick_rate(wide_rows(spark, root), t.fact_rates, limit, dim_time=t.dim_time, **p)


def hero_by_map(spark: SparkSession, root: str, hero: str = DEFAULT_HERO,
                platform: str | None = None, region: str | None = None) -> DataFrame:
    p = _fill(spark, root, platform=platform, region=region)
    t = Tables(spark, root)
    return L.hero_by_map(wide_rows(spark, root), t.fact_rates, hero, dim_time=t.dim_time, **p)


def hero_by_region(spark: SparkSession, root: str, hero: str = DEFAULT_HERO,
                   platform: str | None = None, map_name: str | None = None) -> DataFrame:
    p = _fill(spark, root, platform=platform, map_name=map_name)
    t = Tables(spark, root)
    return L.hero_by_region(wide_rows(spark, root), t.fact_rates, hero, dim_time=t.dim_time, **p)


def hero_history(spark: SparkSession, root: str, hero: str = DEFAULT_HERO) -> DataFrame:
    return L.hero_history(wide_rows(spark, root), hero)


def hero_series(spark: SparkSession, root: str, hero: str = DEFAULT_HERO,
                platform: str | None = None, region: str | None = None,
                map_name: str | None = None) -> DataFrame:
    p = _fill(spark, root, platform=platform, region=region, map_name=map_name)
    return L.hero_series(wide_rows(spark, root), hero, **p)


def compare_dates(spark: SparkSession, root: str, hero: str = DEFAULT_HERO,
                  date1: DateLike = "2025-05-01", date2: DateLike = "2025-05-31",
                  platform: str | None = None, region: str | None = None,
                  map_name: str | None = None) -> DataFrame:
    p = _fill(spark, root, platform=platform, region=region, map_name=map_name)
    return L.compare_dates(wide_rows(spark, root), hero, date1, date2, **p)


def export_latest_rates_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the latest snapshot as JSON lines (nulls kept) and return the records."""
    t = Tables(spark, root)
    rows = L.latest_rates(wide_rows(spark, root), t.fact_rates, dim_time=t.dim_time)
    records = to_json_records(rows, ["hero", "platform", "game_mode", "tier", "region", "map_name"])
    path = (out or scratch_root(spark, "export")) + "/latest_rates.json"
    export_json_lines(records, path)
    return records


def combat_by_hero(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return CB.combat_by_hero(wide_combat_rows(spark, root), filters)


def combat_kpis(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return CB.combat_kpis(combined_rows(spark, root), filters)


# ---- DuckDB statements of the same results, over views named like the tables ----

_LATEST = "(SELECT max(time_id) FROM fact_rates)"
_SLICE = f"""
, l AS (SELECT * FROM wide WHERE time_id = {_LATEST}),
s AS (SELECT platform, region, map_name FROM l GROUP BY platform, region, map_name
      ORDER BY platform, region, map_name LIMIT 1)
"""

# The hero dimension.
LIST_HEROES_SQL = "SELECT hero_id, hero, role, difficulty FROM dim_hero"

# The time dimension.
LIST_SNAPSHOTS_SQL = "SELECT time_id, snapshot_date, snapshot_time, day_name, month, year FROM dim_time"

# The scenario dimension as id, region and map.
LIST_MAPS_SQL = "SELECT scenario_id, region, map_name FROM dim_scenario"

# Wide rows of the largest time id in the fact table.
LATEST_RATES_SQL = WIDE_CTE + f"""
SELECT hero, role, platform, game_mode, tier, region, map_name, win_rate, pick_rate, snapshot_date,
       snapshot_time FROM wide WHERE time_id = {_LATEST}
"""


def _top_rows_sql(metric: str) -> str:
    return WIDE_CTE + _SLICE + f"""
SELECT CAST(row_number() OVER (ORDER BY l.{metric} DESC NULLS LAST, hero, game_mode, tier) AS INTEGER) AS rank,
       hero, role, game_mode, win_rate, pick_rate, snapshot_date, snapshot_time
FROM l JOIN s ON lower(l.platform) = lower(s.platform) AND lower(l.region) = lower(s.region)
              AND lower(l.map_name) = lower(s.map_name)
QUALIFY rank <= 10
"""


# Top 10 latest rows by win for the latest snapshot's first slice.
TOP_WIN_RATE_SQL = _top_rows_sql("win_rate")

# Top 10 latest rows by pick for the latest snapshot's first slice.
TOP_PICK_RATE_SQL = _top_rows_sql("pick_rate")

# The default hero's latest rows across maps, for the first slice's platform and region.
HERO_BY_MAP_SQL = WIDE_CTE + _SLICE + f"""
SELECT l.map_name, game_mode, tier, win_rate, pick_rate
FROM l JOIN s ON lower(l.platform) = lower(s.platform) AND lower(l.region) = lower(s.region)
WHERE lower(hero) = lower('{DEFAULT_HERO}')
"""

# The default hero's latest rows across regions, for the first slice's platform and map.
HERO_BY_REGION_SQL = WIDE_CTE + _SLICE + f"""
SELECT l.region, game_mode, tier, win_rate, pick_rate, snapshot_date, snapshot_time
FROM l JOIN s ON lower(l.platform) = lower(s.platform) AND lower(l.map_name) = lower(s.map_name)
WHERE lower(hero) = lower('{DEFAULT_HERO}')
"""

# Every wide row of the default hero.
HERO_HISTORY_SQL = WIDE_CTE + f"""
SELECT snapshot_date, snapshot_time, day_name, platform, game_mode, tier, region, map_name,
       win_rate, pick_rate FROM wide WHERE lower(hero) = lower('{DEFAULT_HERO}')
"""

# The default hero's rows over time for the latest snapshot's first slice.
HERO_SERIES_SQL = WIDE_CTE + _SLICE + f"""
SELECT w.snapshot_date, w.snapshot_time, w.day_name, w.game_mode, w.tier, w.win_rate, w.pick_rate
FROM wide w JOIN s ON lower(w.platform) = lower(s.platform) AND lower(w.region) = lower(s.region)
                  AND lower(w.map_name) = lower(s.map_name)
WHERE lower(w.hero) = lower('{DEFAULT_HERO}')
"""

# The same slice of the default hero on the two default dates.
COMPARE_DATES_SQL = WIDE_CTE + _SLICE + f"""
SELECT w.snapshot_date, w.snapshot_time, w.game_mode, w.tier, w.win_rate, w.pick_rate
FROM wide w JOIN s ON lower(w.platform) = lower(s.platform) AND lower(w.region) = lower(s.region)
                  AND lower(w.map_name) = lower(s.map_name)
WHERE lower(w.hero) = lower('{DEFAULT_HERO}') AND w.snapshot_date IN (DATE '2025-05-01', DATE '2025-05-31')
"""

_COMBAT = """
WITH c AS (
  SELECT h.hero, h.role, x.platform, t.snapshot_date, f.eliminations_avg, f.deaths_avg,
         f.damage_avg, f.healing_avg
  FROM fact_combat f JOIN dim_hero h USING (hero_id) JOIN dim_context x USING (context_id)
  JOIN dim_scenario s USING (scenario_id) JOIN dim_time t USING (time_id)
)
"""

# Per hero combat means, with the top 10 by eliminations ranked.
COMBAT_BY_HERO_SQL = _COMBAT + """
, g AS (SELECT hero, count(*) AS rows, avg(eliminations_avg) AS eliminations, avg(deaths_avg) AS deaths,
               avg(damage_avg) AS damage, avg(healing_avg) AS healing FROM c WHERE hero IS NOT NULL GROUP BY hero),
r AS (SELECT hero, CAST(row_number() OVER (ORDER BY eliminations DESC NULLS LAST, hero) AS INTEGER) AS rank FROM g)
SELECT g.*, CASE WHEN r.rank <= 10 THEN r.rank END AS rank FROM g JOIN r USING (hero)
"""

# Rows of both sources, distinct heroes, mean win of rate rows and mean eliminations.
COMBAT_KPIS_SQL = WIDE_CTE + """
, u AS (SELECT hero, CAST(win_rate AS DOUBLE) AS w, NULL::DOUBLE AS e FROM wide
        UNION ALL
        SELECT h.hero, NULL, f.eliminations_avg FROM fact_combat f JOIN dim_hero h USING (hero_id)
        JOIN dim_context x USING (context_id) JOIN dim_scenario s USING (scenario_id)
        JOIN dim_time t USING (time_id))
SELECT count(*) AS rows, count(DISTINCT hero) AS heroes, avg(w) AS mean_win, avg(e) AS mean_eliminations FROM u
"""
