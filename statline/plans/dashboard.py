"""Dashboard panels as jobs over the warehouse under ``root``.

Every panel takes optional ``Filters``; panels that by design ignore some
filters drop them themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.operators import aggregates as A
from statline.operators import audit as AU
from statline.operators import combat as CO
from statline.operators import patches as PA
from statline.operators import trends as TR
from statline.operators.filters import NO_FILTERS, Filters
from statline.operators.star import union_sources
from statline.plans.warehouse import WIDE_CTE, sql_round_mean, wide_combat_rows, wide_rows
from statline.sources.tables import Tables


def star_join_rates(spark: SparkSession, root: str) -> DataFrame:
    """The wide rate rows: facts joined to all four dimensions."""
    return wide_rows(spark, root)


def star_join_combat(spark: SparkSession, root: str) -> DataFrame:
    return wide_combat_rows(spark, root).select(
        "hero", "role", "platform", "game_mode", "region", "map_name", "snapshot_date",
        "eliminations_avg", "deaths_avg", "damage_avg", "healing_avg")


def union_rates_and_combat(spark: SparkSession, root: str) -> DataFrame:
    return union_sources(wide_rows(spark, root), wide_combat_rows(spark, root))


def filter_observations(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return filters.apply(wide_rows(spark, root)).select(
        "hero_id", "context_id", "scenario_id", "time_id", "hero", "role", "platform",
        "game_mode", "tier", "region", "map_name", "snapshot_date", "win_rate", "pick_rate")


def competitive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Competitive matches on PC since June 2025."""
    return filter_observations(spark, root, Filters(platform="PC", game_mode="Competitive", start="2025-06-01"))


def top_tier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tanks and supports in the two highest tiers."""
    return filter_observations(spark, root, Filters(role=["tank", "support"], tier=["Master", "Grandmaster"]))


def kpi_summary(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.kpi_summary(wide_rows(spark, root), filters)


def kpi_labels(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.kpi_labels(A.kpi_summary(wide_rows(spark, root), filters))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_values(wide_rows(spark, root))


def mean_by_dimension(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.mean_by_dimension(wide_rows(spark, root), filters)


def role_mean_share(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.role_mean_share(wide_rows(spark, root), filters)


def role_counts(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.role_counts(wide_rows(spark, root), filters)


def mode_role_rollup(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.mode_role_rollup(wide_rows(spark, root), filters)


def role_profile(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.role_profile(wide_rows(spark, root), filters)


def hero_means(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.hero_means(wide_rows(spark, root), filters)


def tier_means(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.tier_means(wide_rows(spark, root), filters)


def hero_quadrants(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.hero_quadrants(wide_rows(spark, root), filters)


def hero_map_matrix(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
                    n: int = 15) -> DataFrame:
    return A.hero_map_matrix(wide_rows(spark, root), filters, n)


def role_platform_matrix(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
                         role: str = "tank") -> DataFrame:
    return A.role_platform_matrix(wide_rows(spark, root), filters, role)


def weekend_split_top(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.weekend_split_top(wide_rows(spark, root), filters)


def platform_split_top(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.platform_split_top(wide_rows(spark, root), filters)


def region_pick_split_top(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.region_pick_split_top(wide_rows(spark, root), filters)


def most_consistent(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.most_consistent(wide_rows(spark, root), filters)


def box_stats(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.box_stats(wide_rows(spark, root), filters)


def approx_box_stats(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.approx_box_stats(wide_rows(spark, root), filters)


def win_histogram(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
                  bins: int = 30) -> DataFrame:
    return A.win_histogram(wide_rows(spark, root), filters, bins)


def radar_scores(spark: SparkSession, root: str, hero1: str = "Vantor", hero2: str = "Brannoc",
                 filters: Filters = NO_FILTERS) -> DataFrame:
    return A.radar_scores(wide_rows(spark, root), hero1, hero2, filters)


def competitive_tier_ranking(spark: SparkSession, root: str,
                             filters: Filters = Filters(game_mode="Competitive")) -> DataFrame:
    return A.competitive_tier_ranking(wide_rows(spark, root), filters)


def overview_page(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.overview_page(union_rates_and_combat(spark, root), filters)


def patch_comparison(spark: SparkSession, root: str) -> DataFrame:
    return PA.patch_comparison(wide_rows(spark, root), Tables(spark, root).patches)


def patch_meta_evolution(spark: SparkSession, root: str) -> DataFrame:
    return PA.patch_meta_evolution(wide_rows(spark, root), Tables(spark, root).patches)


def combat_win_link(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return CO.combat_win_link(t.fact_combat, t.fact_rates, t.dim_hero)


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return AU.warehouse_audit(t.fact_rates, t.fact_combat, {name: t.table(name) for name in AU.DIMENSION_KEYS})


def zero_filled_means(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.zero_filled_means(wide_rows(spark, root), filters)


def best_per_region(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.best_per_region(wide_rows(spark, root), filters)


def best_per_map(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.best_per_map(wide_rows(spark, root), filters)


def top_per_region_for_role(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
                            role: str = "support") -> DataFrame:
    return A.top_per_region_for_role(wide_rows(spark, root), filters, role)


def latest_day_leaderboard(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.latest_day_leaderboard(wide_rows(spark, root), filters)


def top_heroes(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.top_heroes(wide_rows(spark, root), filters)


def top_maps(spark: SparkSession, root: str, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    return A.top_maps(wide_rows(spark, root), filters, n)


def detail_ranking(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.detail_ranking(wide_rows(spark, root), filters)


def hero_table(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return A.hero_table(wide_rows(spark, root), filters)


def preview_page(spark: SparkSession, root: str, offset: int = 0, size: int = 100,
                 threshold: float = 52.0) -> DataFrame:
    return A.preview_page(wide_rows(spark, root), offset, size, threshold)


def daily_trend_top(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
                    n: int = 5) -> DataFrame:
    return TR.daily_trend_top(wide_rows(spark, root), filters, n)


def tier_trend(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
               n: int = 5) -> DataFrame:
    return TR.tier_trend(wide_rows(spark, root), filters, n)


def day_over_day_change(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return TR.day_over_day_change(wide_rows(spark, root), filters)


def linear_forecast(spark: SparkSession, root: str, filters: Filters = NO_FILTERS,
                    n: int = 5, horizon: int = 7) -> DataFrame:
    return TR.linear_forecast(TR.daily_trend_top(wide_rows(spark, root), filters, n), horizon)


def half_period_change(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return TR.half_period_change(wide_rows(spark, root), filters)


def risers_and_fallers(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return TR.risers_and_fallers(TR.half_period_change(wide_rows(spark, root), filters))


def hero_report_card(spark: SparkSession, root: str, filters: Filters = NO_FILTERS) -> DataFrame:
    return TR.hero_report_card(wide_rows(spark, root), filters)


# ---- DuckDB statements of the same results, over views named like the tables ----


_MW = "sum(win_h) * 1.0 / count(win_h)"
_MP = "sum(pick_h) * 1.0 / count(pick_h)"


def _top_heroes_sql(n: int, metric: str = _MW, where: str = "TRUE") -> str:
    return (f"SELECT hero FROM wide WHERE hero IS NOT NULL AND {where} GROUP BY hero "
            f"ORDER BY {metric} DESC NULLS LAST, hero LIMIT {n}")


# Every wide row with its dimension attributes.
STAR_JOIN_RATES_SQL = WIDE_CTE + """
SELECT hero_id, context_id, scenario_id, time_id, hero, role, platform, game_mode, tier, region,
       map_name, snapshot_date, snapshot_time, day_name, is_weekend, win_rate, pick_rate
FROM wide
"""

# Every combat fact row joined to its four dimensions.
STAR_JOIN_COMBAT_SQL = """
SELECT h.hero, h.role, c.platform, c.game_mode, s.region, s.map_name, t.snapshot_date,
       f.eliminations_avg, f.deaths_avg, f.damage_avg, f.healing_avg
FROM fact_combat f JOIN dim_hero h USING (hero_id) JOIN dim_context c USING (context_id)
JOIN dim_scenario s USING (scenario_id) JOIN dim_time t USING (time_id)
"""

# Rate rows tagged rates and combat rows tagged stats, stacked by name.
UNION_SOURCES_SQL = WIDE_CTE + """
SELECT 'rates' AS source, hero, role, platform, game_mode, region, map_name, snapshot_date,
       CAST(win_rate AS DOUBLE) AS win_rate, CAST(pick_rate AS DOUBLE) AS pick_rate,
       NULL::DOUBLE AS eliminations_avg, NULL::DOUBLE AS deaths_avg, NULL::DOUBLE AS damage_avg,
       NULL::DOUBLE AS healing_avg
FROM wide
UNION ALL
SELECT 'stats', h.hero, h.role, c.platform, c.game_mode, s.region, s.map_name, t.snapshot_date,
       NULL, NULL, f.eliminations_avg, f.deaths_avg, f.damage_avg, f.healing_avg
FROM fact_combat f JOIN dim_hero h USING (hero_id) JOIN dim_context c USING (context_id)
JOIN dim_scenario s USING (scenario_id) JOIN dim_time t USING (time_id)
"""

# Headline figures and the top hero overall and on the latest day.
KPI_SUMMARY_SQL = WIDE_CTE + f"""
, h AS (SELECT hero, {_MW} AS m FROM wide WHERE hero IS NOT NULL GROUP BY hero),
hl AS (SELECT hero, {_MW} AS m FROM wide
       WHERE hero IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM wide) GROUP BY hero)
SELECT count(*) AS rows, count(DISTINCT hero) AS heroes, count(DISTINCT snapshot_date) AS days,
       {_MW} / 100 AS mean_win, {_MP} / 100 AS mean_pick,
       (SELECT hero FROM h WHERE m IS NOT NULL ORDER BY m DESC, hero LIMIT 1) AS top_hero,
       (SELECT hero FROM hl WHERE m IS NOT NULL ORDER BY m DESC, hero LIMIT 1) AS top_hero_latest
FROM wide
"""

# Distinct values of each filter dimension and the date bounds.
DISTINCT_VALUES_SQL = WIDE_CTE + """
SELECT 'hero' AS dimension, hero AS value FROM wide WHERE hero IS NOT NULL
UNION SELECT 'role', role FROM wide WHERE role IS NOT NULL
UNION SELECT 'platform', platform FROM wide WHERE platform IS NOT NULL
UNION SELECT 'region', region FROM wide WHERE region IS NOT NULL
UNION SELECT 'map_name', map_name FROM wide WHERE map_name IS NOT NULL
UNION SELECT 'game_mode', game_mode FROM wide WHERE game_mode IS NOT NULL
UNION SELECT 'snapshot_date', CAST(min(snapshot_date) AS VARCHAR) FROM wide HAVING count(*) > 0
UNION SELECT 'snapshot_date', CAST(max(snapshot_date) AS VARCHAR) FROM wide HAVING count(*) > 0
"""

# Mean win and rows by platform, region and weekend flag.
MEAN_BY_DIMENSION_SQL = WIDE_CTE + f"""
SELECT 'platform' AS dimension, platform AS value, {_MW} / 100 AS mean_win, count(*) AS rows
FROM wide WHERE platform IS NOT NULL GROUP BY platform
UNION ALL
SELECT 'region', region, {_MW} / 100, count(*) FROM wide WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'weekend', CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END, {_MW} / 100, count(*)
FROM wide GROUP BY 2
"""

# Rounded mean win per role and its share of the sum of role means.
ROLE_MEAN_SHARE_SQL = WIDE_CTE + f"""
, r AS (SELECT role, {sql_round_mean('win_h')} AS mean_win FROM wide WHERE role IS NOT NULL GROUP BY role)
SELECT role, mean_win, mean_win / sum(mean_win) OVER () AS share FROM r
"""

# Rows per role and share of rows with a role.
ROLE_COUNTS_SQL = WIDE_CTE + """
SELECT role, count(*) AS rows, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM wide WHERE role IS NOT NULL GROUP BY role
"""

# Row counts by mode and role, with mode subtotals and a total.
MODE_ROLE_ROLLUP_SQL = WIDE_CTE + """
SELECT game_mode, role, 0 AS level, count(*) AS rows FROM wide WHERE role IS NOT NULL
GROUP BY game_mode, role
UNION ALL SELECT game_mode, NULL, 1, count(*) FROM wide GROUP BY game_mode
UNION ALL SELECT NULL, NULL, 2, count(*) FROM wide
"""

# Mean win and five times mean pick per role.
ROLE_PROFILE_SQL = WIDE_CTE + f"""
SELECT role, {_MW} / 100 AS mean_win, {_MP} / 100 * 5 AS pick_score
FROM wide WHERE role IS NOT NULL GROUP BY role
"""

# Mean win and pick per hero and role.
HERO_MEANS_SQL = WIDE_CTE + f"""
SELECT hero, role, {_MW} / 100 AS mean_win, {_MP} / 100 AS mean_pick, count(*) AS rows
FROM wide WHERE role IS NOT NULL GROUP BY hero, role
"""

# Mean rates per tier and role, with the spread of hero means.
TIER_MEANS_SQL = WIDE_CTE + f"""
, h AS (SELECT tier, role, hero, {_MW} AS m FROM wide WHERE role IS NOT NULL AND tier IS NOT NULL
        GROUP BY tier, role, hero),
s AS (SELECT tier, role, (max(m) - min(m)) / 100 AS hero_spread, count(*) AS heroes FROM h GROUP BY tier, role)
SELECT tier, role, {_MW} / 100 AS mean_win, {_MP} / 100 AS mean_pick, count(*) AS rows, heroes, hero_spread
FROM wide JOIN s USING (tier, role) GROUP BY tier, role, heroes, hero_spread
"""

# Each hero's quadrant against the mean of hero means.
HERO_QUADRANTS_SQL = WIDE_CTE + f"""
, m AS (SELECT hero, role, {_MW} / 100 AS mean_win, {_MP} / 100 AS mean_pick
        FROM wide WHERE role IS NOT NULL GROUP BY hero, role),
t AS (SELECT avg(mean_win) AS wt, avg(mean_pick) AS pt FROM m)
SELECT hero, role, mean_win, mean_pick, wt AS win_threshold, pt AS pick_threshold,
       CASE WHEN coalesce(mean_win > wt, false) AND coalesce(mean_pick > pt, false) THEN 'overpowered'
            WHEN coalesce(mean_win > wt, false) THEN 'niche_strong'
            WHEN coalesce(mean_pick > pt, false) THEN 'popular_weak' ELSE 'underpowered' END AS quadrant
FROM m, t
"""

# One-decimal mean win of the top 15 heroes on every map present.
HERO_MAP_MATRIX_SQL = WIDE_CTE + f"""
, t AS ({_top_heroes_sql(15)}),
m AS (SELECT DISTINCT map_name FROM wide WHERE map_name IS NOT NULL),
c AS (SELECT hero, map_name, sum(win_h) AS s, count(win_h) AS n FROM wide GROUP BY hero, map_name)
SELECT t.hero, m.map_name,
       CASE WHEN c.n > 0 THEN CAST(floor((2 * c.s + 10 * c.n) / (20.0 * c.n)) / 10.0 AS DOUBLE) END AS mean_win
FROM t CROSS JOIN m LEFT JOIN c ON c.hero = t.hero AND c.map_name = m.map_name
"""

# Per tank hero: PC and Console mean win, two decimals.
ROLE_PLATFORM_MATRIX_SQL = WIDE_CTE + """
, g AS (SELECT hero, sum(CASE WHEN platform = 'PC' THEN win_h END) AS a_s,
               count(CASE WHEN platform = 'PC' THEN win_h END) AS a_n,
               sum(CASE WHEN platform = 'Console' THEN win_h END) AS b_s,
               count(CASE WHEN platform = 'Console' THEN win_h END) AS b_n
        FROM wide WHERE role = 'tank' GROUP BY hero)
SELECT hero, CASE WHEN a_n > 0 THEN CAST(floor((2 * a_s + a_n) / (2.0 * a_n)) / 100.0 AS DOUBLE) END AS win_pc,
       CASE WHEN b_n > 0 THEN CAST(floor((2 * b_s + b_n) / (2.0 * b_n)) / 100.0 AS DOUBLE) END AS win_console
FROM g
"""

# Weekend and weekday mean win of the top 10 heroes.
WEEKEND_SPLIT_TOP_SQL = WIDE_CTE + f"""
SELECT hero, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS period, {_MW} / 100 AS mean_win
FROM wide WHERE hero IN ({_top_heroes_sql(10)}) GROUP BY hero, period
"""

# Mean win per platform of the top 8 heroes.
PLATFORM_SPLIT_TOP_SQL = WIDE_CTE + f"""
SELECT hero, platform, {_MW} / 100 AS mean_win
FROM wide WHERE hero IN ({_top_heroes_sql(8)}) AND platform IS NOT NULL GROUP BY hero, platform
"""

# Mean pick per region of the top 8 heroes by pick.
REGION_PICK_SPLIT_TOP_SQL = WIDE_CTE + f"""
SELECT hero, region, {_MP} / 100 AS mean_pick
FROM wide WHERE hero IN ({_top_heroes_sql(8, _MP)}) AND region IS NOT NULL GROUP BY hero, region
"""

# The 10 hero-role groups with the smallest sample deviation of win.
MOST_CONSISTENT_SQL = WIDE_CTE + f"""
SELECT hero, role, stddev_samp(CAST(win_rate AS DOUBLE)) AS stddev, {_MW} / 100 AS mean_win
FROM wide WHERE role IS NOT NULL GROUP BY hero, role HAVING count(win_rate) >= 2
ORDER BY stddev, hero, role LIMIT 10
"""

# Per role quartiles, whiskers, outliers, mean and population deviation of win.
BOX_STATS_SQL = WIDE_CTE + """
, v AS (SELECT role, CAST(win_rate AS DOUBLE) AS w FROM wide WHERE role IS NOT NULL AND win_rate IS NOT NULL),
s AS (SELECT role, count(*) AS rows, quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS median,
             quantile_cont(w, 0.75) AS q3, avg(w) AS mean, stddev_pop(w) AS stddev FROM v GROUP BY role),
k AS (SELECT s.role, min(CASE WHEN w >= q1 - 1.5 * (q3 - q1) THEN w END) AS lw,
             max(CASE WHEN w <= q3 + 1.5 * (q3 - q1) THEN w END) AS uw
      FROM v JOIN s USING (role) GROUP BY s.role),
o AS (SELECT v.role, count(CASE WHEN w < lw OR w > uw THEN 1 END) AS outliers FROM v JOIN k USING (role) GROUP BY v.role)
SELECT s.role, rows, q1, median, q3, lw AS lower_whisker, uw AS upper_whisker, outliers, mean, stddev
FROM s JOIN k USING (role) JOIN o USING (role)
"""

# Row counts in 30 equal bins of win from minimum to maximum.
WIN_HISTOGRAM_SQL = WIDE_CTE + """
, v AS (SELECT win_h AS v FROM wide WHERE win_h IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(30, CAST(floor((v - lo) * 30.0 / (hi - lo)) AS BIGINT) + 1) END AS bin
      FROM v, b),
bins AS (SELECT range + 1 AS bin FROM range(30))
SELECT CAST(bins.bin AS INTEGER) AS bin, lo / 100.0 + (bins.bin - 1) * ((hi - lo) / 100.0 / 30) AS bin_start,
       lo / 100.0 + bins.bin * ((hi - lo) / 100.0 / 30) AS bin_end, count(x.bin) AS rows
FROM bins CROSS JOIN b LEFT JOIN x ON x.bin = bins.bin WHERE lo IS NOT NULL
GROUP BY bins.bin, lo, hi
"""

# Means per hero with missing rates as zero and skipped.
ZERO_FILLED_MEANS_SQL = WIDE_CTE + f"""
SELECT hero, count(*) AS rows, coalesce(sum(win_h), 0) * 1.0 / count(*) / 100 AS mean_win_zero,
       coalesce(sum(pick_h), 0) * 1.0 / count(*) / 100 AS mean_pick_zero,
       {_MW} / 100 AS mean_win_skip, {_MP} / 100 AS mean_pick_skip
FROM wide GROUP BY hero
"""

# The best hero by mean win in each region.
BEST_PER_REGION_SQL = WIDE_CTE + f"""
SELECT region, hero, {_MW} / 100 AS mean_win FROM wide WHERE region IS NOT NULL GROUP BY region, hero
QUALIFY row_number() OVER (PARTITION BY region ORDER BY {_MW} DESC NULLS LAST, hero) = 1
"""

# The best hero and role by mean win on each map.
BEST_PER_MAP_SQL = WIDE_CTE + f"""
SELECT map_name, hero, role, {_MW} / 100 AS mean_win FROM wide
WHERE role IS NOT NULL AND map_name IS NOT NULL GROUP BY map_name, hero, role
QUALIFY row_number() OVER (PARTITION BY map_name ORDER BY {_MW} DESC NULLS LAST, hero, role) = 1
"""

# Top three support heroes per region.
TOP_PER_REGION_FOR_ROLE_SQL = WIDE_CTE + f"""
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY {_MW} DESC NULLS LAST, hero) AS INTEGER) AS rank,
       hero, {_MW} / 100 AS mean_win
FROM wide WHERE role = 'support' AND region IS NOT NULL GROUP BY region, hero QUALIFY rank <= 3
"""

# Every hero of the latest day, ranked by mean win.
LATEST_DAY_LEADERBOARD_SQL = WIDE_CTE + f"""
SELECT snapshot_date, CAST(row_number() OVER (ORDER BY {_MW} DESC NULLS LAST, hero, role) AS INTEGER) AS rank,
       hero, role, {_MW} / 100 AS mean_win, {_MP} / 100 AS mean_pick
FROM wide WHERE role IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM wide)
GROUP BY snapshot_date, hero, role
"""

# Top 10 hero-role groups by mean win.
TOP_HEROES_SQL = WIDE_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY {_MW} DESC NULLS LAST, hero, role) AS INTEGER) AS rank,
       hero, role, {_MW} / 100 AS mean_win, {_MP} / 100 AS mean_pick
FROM wide WHERE role IS NOT NULL GROUP BY hero, role QUALIFY rank <= 10
"""

# Top 10 maps by mean win.
TOP_MAPS_SQL = WIDE_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY {_MW} DESC NULLS LAST, map_name) AS INTEGER) AS rank,
       map_name, {_MW} / 100 AS mean_win
FROM wide WHERE map_name IS NOT NULL GROUP BY map_name QUALIFY rank <= 10
"""

# Top 20 detail groups by mean win rounded before ranking.
DETAIL_RANKING_SQL = WIDE_CTE + f"""
, g AS (SELECT hero, role, platform, region, {sql_round_mean('win_h')} AS mean_win,
               {sql_round_mean('pick_h')} AS mean_pick
        FROM wide WHERE role IS NOT NULL AND platform IS NOT NULL AND region IS NOT NULL
        GROUP BY hero, role, platform, region)
SELECT CAST(row_number() OVER (ORDER BY mean_win DESC NULLS LAST, hero, role, platform, region) AS INTEGER) AS rank,
       hero, role, platform, region, mean_win, mean_pick
FROM g QUALIFY rank <= 20
"""

# Top 50 hero-role groups by unrounded mean win, shown to one decimal.
HERO_TABLE_SQL = WIDE_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY {_MW} DESC NULLS LAST, hero, role) AS INTEGER) AS rank,
       hero, role, {sql_round_mean('win_h', 1)} AS mean_win, {sql_round_mean('pick_h', 1)} AS mean_pick
FROM wide WHERE role IS NOT NULL GROUP BY hero, role QUALIFY rank <= 50
"""

# The first 100 wide rows in the display order, with the strong-win flag.
PREVIEW_PAGE_SQL = WIDE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, hero, platform, game_mode, tier, region, map_name,
                                        hero_id, context_id, scenario_id, time_id) AS BIGINT) AS position,
       snapshot_date, hero, platform, game_mode, tier, region, map_name, win_rate, pick_rate,
       win_rate > 52 AS strong
FROM wide QUALIFY position <= 100
"""

# Daily mean win of the top 5 heroes on days with a value.
DAILY_TREND_TOP_SQL = WIDE_CTE + f"""
SELECT hero, snapshot_date, {_MW} / 100 AS mean_win
FROM wide WHERE hero IN ({_top_heroes_sql(5)}) GROUP BY hero, snapshot_date HAVING count(win_h) > 0
"""

# Least-squares line per top-5 series, projected seven days.
LINEAR_FORECAST_SQL = WIDE_CTE + f"""
, p AS (SELECT hero, snapshot_date, {_MW} / 100 AS y FROM wide WHERE hero IN ({_top_heroes_sql(5)})
        GROUP BY hero, snapshot_date HAVING count(win_h) > 0),
x AS (SELECT *, CAST(row_number() OVER (PARTITION BY hero ORDER BY snapshot_date) - 1 AS DOUBLE) AS x FROM p),
f AS (SELECT hero, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             max(snapshot_date) AS last FROM x GROUP BY hero HAVING count(*) >= 3)
SELECT hero, CAST(h AS INTEGER) AS h, CAST(last + CAST(h AS INTEGER) AS DATE) AS snapshot_date,
       intercept + slope * (n - 1 + h) AS forecast, slope, intercept
FROM f CROSS JOIN range(1, 8) AS r(h)
"""

# Daily mean win per tier of the top 5 heroes, and its gap to the hero's all-tier mean that day.
TIER_TREND_SQL = WIDE_CTE + f"""
, d AS (SELECT hero, tier, snapshot_date, sum(win_h) AS s, count(win_h) AS n FROM wide
        WHERE tier IS NOT NULL AND hero IN ({_top_heroes_sql(5, where="tier IS NOT NULL")})
        GROUP BY hero, tier, snapshot_date HAVING count(win_h) > 0)
SELECT hero, tier, snapshot_date, s * 1.0 / n / 100 AS mean_win,
       s * 1.0 / n / 100 - sum(s) OVER (PARTITION BY hero, snapshot_date) * 1.0
         / sum(n) OVER (PARTITION BY hero, snapshot_date) / 100 AS vs_all_tiers
FROM d
"""

# Daily mean win per hero and its change since the hero's previous day with a value.
DAY_OVER_DAY_CHANGE_SQL = WIDE_CTE + f"""
, d AS (SELECT hero, snapshot_date, {_MW} / 100 AS mean_win FROM wide WHERE hero IS NOT NULL
        GROUP BY hero, snapshot_date HAVING count(win_h) > 0)
SELECT hero, snapshot_date, mean_win,
       lag(snapshot_date) OVER (PARTITION BY hero ORDER BY snapshot_date) AS previous_date,
       mean_win - lag(mean_win) OVER (PARTITION BY hero ORDER BY snapshot_date) AS change
FROM d
"""

# Change in mean win between the later and earlier halves of the dates.
HALF_PERIOD_CHANGE_SQL = WIDE_CTE + f"""
, d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS i, count(*) OVER () AS n
        FROM (SELECT DISTINCT snapshot_date FROM wide WHERE snapshot_date IS NOT NULL)),
s AS (SELECT snapshot_date AS split FROM d WHERE n >= 3 AND i = n // 2),
g AS (SELECT hero, sum(CASE WHEN snapshot_date <= split THEN win_h END) AS es,
             count(CASE WHEN snapshot_date <= split THEN win_h END) AS en,
             sum(CASE WHEN snapshot_date > split THEN win_h END) AS ls,
             count(CASE WHEN snapshot_date > split THEN win_h END) AS ln
      FROM wide, s WHERE hero IS NOT NULL GROUP BY hero)
SELECT hero, es * 1.0 / en / 100 AS early_mean, ls * 1.0 / ln / 100 AS late_mean,
       ls * 1.0 / ln / 100 - es * 1.0 / en / 100 AS change
FROM g WHERE en > 0 AND ln > 0
"""

# The five largest and five smallest half-period changes.
RISERS_AND_FALLERS_SQL = HALF_PERIOD_CHANGE_SQL.replace(
    "\nSELECT hero, es * 1.0", "\n, c AS (SELECT hero, es * 1.0", 1) + """)
SELECT * FROM (SELECT 'rising' AS direction, hero, change FROM c ORDER BY change DESC NULLS LAST, hero LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'falling', hero, change FROM c ORDER BY change ASC NULLS LAST, hero LIMIT 5)
"""

# All wide rows with their ids (no filters given).
FILTER_OBSERVATIONS_SQL = WIDE_CTE + """
SELECT hero_id, context_id, scenario_id, time_id, hero, role, platform, game_mode, tier, region,
       map_name, snapshot_date, win_rate, pick_rate FROM wide
"""

# Rows of one platform and mode from a day on.
COMPETITIVE_ROWS_SQL = FILTER_OBSERVATIONS_SQL + """
WHERE platform = 'PC' AND game_mode = 'Competitive' AND snapshot_date >= DATE '2025-06-01'
"""

# Rows of two roles in two tiers.
TOP_TIER_ROWS_SQL = FILTER_OBSERVATIONS_SQL + """
WHERE role IN ('tank', 'support') AND tier IN ('Master', 'Grandmaster')
"""

# Heroes per single tier in competitive play, ranked in the tier, in their role and over all tiers.
COMPETITIVE_TIER_RANKING_SQL = WIDE_CTE + """
, r AS (SELECT * FROM wide WHERE game_mode = 'Competitive' AND tier <> 'All'),
o AS (SELECT hero, row_number() OVER (ORDER BY sum(win_h) * 1.0 / count(win_h) DESC, hero) AS place
      FROM r WHERE win_h IS NOT NULL GROUP BY hero),
g AS (SELECT tier, hero, min(role) AS role, sum(win_h) * 0.01 / count(win_h) AS mean_win,
             sum(pick_h) * 0.01 / nullif(count(pick_h), 0) AS mean_pick
      FROM r GROUP BY tier, hero HAVING count(win_h) > 0)
SELECT tier, hero, role, mean_win, mean_pick,
       CAST(row_number() OVER (PARTITION BY tier ORDER BY mean_win DESC, hero) AS INTEGER) AS tier_rank,
       CASE WHEN role IS NOT NULL THEN
         CAST(row_number() OVER (PARTITION BY tier, role ORDER BY mean_win DESC, hero) AS INTEGER) END AS role_rank,
       CAST(place AS INTEGER) AS overall_rank
FROM g JOIN o USING (hero)
"""

# Headline figures, top ten heroes and rows per role over rate and combat rows together.
OVERVIEW_PAGE_SQL = WIDE_CTE + """
, u AS (SELECT hero, role, snapshot_date, win_rate, pick_rate FROM wide UNION ALL
        SELECT hero, role, snapshot_date, NULL, NULL FROM fact_combat JOIN dim_hero USING (hero_id)
        JOIN dim_context USING (context_id) JOIN dim_scenario USING (scenario_id) JOIN dim_time USING (time_id)),
h AS (SELECT hero, CAST(avg(win_rate) AS DOUBLE) AS w FROM u WHERE hero IS NOT NULL GROUP BY hero HAVING w IS NOT NULL)
SELECT 'kpi' AS panel, 'samples' AS item, CAST(count(*) AS DOUBLE) AS value, CAST(NULL AS INTEGER) AS rank FROM u
UNION ALL SELECT 'kpi', 'days', count(DISTINCT snapshot_date), NULL FROM u
UNION ALL SELECT 'kpi', 'mean_win', avg(win_rate), NULL FROM u
UNION ALL SELECT 'kpi', 'mean_pick', avg(pick_rate), NULL FROM u
UNION ALL (SELECT 'top_heroes', hero, w, row_number() OVER (ORDER BY w DESC, hero) AS place FROM h ORDER BY place LIMIT 10)
UNION ALL SELECT 'roles', role, count(*), NULL FROM u WHERE role IS NOT NULL GROUP BY role
"""

# Each hero's means between a patch and the next release date, and between the one before and it.
PATCH_COMPARISON_SQL = WIDE_CTE + """
, p AS (SELECT DISTINCT patch_id, version, released_on FROM patches WHERE released_on IS NOT NULL),
b AS (SELECT p.*, (SELECT max(released_on) FROM p x WHERE x.released_on < p.released_on) AS lo,
             (SELECT min(released_on) FROM p x WHERE x.released_on > p.released_on) AS hi FROM p),
g AS (SELECT patch_id, version, released_on, hero,
             avg(win_rate) FILTER (snapshot_date < released_on) AS win_before,
             avg(win_rate) FILTER (snapshot_date >= released_on) AS win_after,
             avg(pick_rate) FILTER (snapshot_date < released_on) AS pick_before,
             avg(pick_rate) FILTER (snapshot_date >= released_on) AS pick_after
      FROM b JOIN wide ON (lo IS NULL OR snapshot_date >= lo) AND (hi IS NULL OR snapshot_date < hi)
      WHERE snapshot_date IS NOT NULL GROUP BY ALL)
SELECT patch_id, version, released_on, hero, win_before, win_after, win_after - win_before AS win_change,
       pick_before, pick_after, pick_after - pick_before AS pick_change
FROM g
"""

# Heroes above the average of heroes on both rates, per patch in force and slice.
PATCH_META_EVOLUTION_SQL = WIDE_CTE + """
, p AS (SELECT released_on, max(patch_id) AS patch_id, arg_max(version, patch_id) AS version
        FROM patches WHERE released_on IS NOT NULL GROUP BY released_on),
w AS (SELECT wide.*, (SELECT max(released_on) FROM p WHERE released_on <= snapshot_date) AS released_on FROM wide),
s AS (SELECT released_on, unnest(['platform', 'region', 'tier', 'map_name']) AS dimension,
             unnest([platform, region, tier, map_name]) AS value, hero, win_h, pick_h
      FROM w WHERE released_on IS NOT NULL),
h AS (SELECT released_on, dimension, value, hero, sum(win_h) * 0.01 / nullif(count(win_h), 0) AS mean_win,
             sum(pick_h) * 0.01 / nullif(count(pick_h), 0) AS mean_pick
      FROM s WHERE value IS NOT NULL GROUP BY ALL),
d AS (SELECT * FROM h QUALIFY
        round(mean_win, 9) > round(avg(mean_win) OVER (PARTITION BY released_on, dimension, value), 9)
        AND round(mean_pick, 9) > round(avg(mean_pick) OVER (PARTITION BY released_on, dimension, value), 9)),
e AS (SELECT released_on, lag(released_on) OVER (ORDER BY released_on) AS earlier
      FROM (SELECT DISTINCT released_on FROM w WHERE released_on IS NOT NULL))
SELECT patch_id, version, dimension, value, hero, mean_win, mean_pick,
       CASE WHEN earlier IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM d x WHERE x.released_on = earlier AND x.dimension = d.dimension
                             AND x.value = d.value AND x.hero = d.hero) END AS is_new
FROM d JOIN e USING (released_on) JOIN p USING (released_on)
"""

# Correlation of each combat measure with the win rate of the same cell, per role.
COMBAT_WIN_LINK_SQL = """
WITH m AS (
  SELECT h.role, unnest(['eliminations_avg', 'deaths_avg', 'damage_avg', 'healing_avg']) AS measure,
         unnest([eliminations_avg, deaths_avg, damage_avg, healing_avg]) AS x, CAST(f.win_rate AS DOUBLE) AS y
  FROM fact_combat c JOIN fact_rates f USING (hero_id, context_id, scenario_id, time_id) JOIN dim_hero h USING (hero_id)
  WHERE h.role IS NOT NULL),
u AS (SELECT role, measure, CASE WHEN isfinite(x) AND y IS NOT NULL THEN x END AS x, y FROM m)
SELECT role, measure, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN corr(y, x) FILTER (x IS NOT NULL) END AS correlation
FROM u GROUP BY role, measure
"""

_ORPHANS = "\nUNION ALL ".join(
    f"SELECT 'orphan_{d}', '{f}', count(*) FROM {f} WHERE NOT EXISTS (SELECT 1 FROM dim_{d} d WHERE d.{d}_id = {f}.{d}_id)"
    for f in ("fact_rates", "fact_combat") for d in AU.IDS)
_REPEATED = "\nUNION ALL ".join(
    f"SELECT 'repeated_key', '{t}', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(keys)})"
    for t, keys in [*((f, AU.IDS.values()) for f in ("fact_rates", "fact_combat")), *AU.DIMENSION_KEYS.items()])

# Broken references, repeated keys, unusable values and missing days.
WAREHOUSE_AUDIT_SQL = f"""
WITH c("check", "table", failing) AS ({_ORPHANS}
UNION ALL {_REPEATED}
UNION ALL SELECT 'bad_value', 'fact_rates', count(*) FROM fact_rates
  WHERE win_rate IS NULL OR pick_rate IS NULL OR NOT win_rate BETWEEN 0 AND 100 OR NOT pick_rate BETWEEN 0 AND 100
UNION ALL SELECT 'bad_value', 'fact_combat', count(*) FROM fact_combat
  WHERE list_bool_or([x < 0 OR NOT isfinite(x) FOR x IN [eliminations_avg, deaths_avg, damage_avg, healing_avg]])
UNION ALL SELECT 'missing_day', 'fact_rates',
  coalesce(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 - count(DISTINCT snapshot_date), 0)
  FROM fact_rates JOIN dim_time USING (time_id))
SELECT "check", "table", CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM c
"""
