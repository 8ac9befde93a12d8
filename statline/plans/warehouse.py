"""Building blocks shared by the jobs: the wide rows of a warehouse root and
the SQL that states the same rows for DuckDB-based checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.operators.star import union_sources, wide_combat, wide_rates
from statline.sources.tables import Tables


def wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """The wide rate rows of the warehouse under ``root``."""
    t = Tables(spark, root)
    return wide_rates(t.fact_rates, t.dim_hero, t.dim_context, t.dim_scenario, t.dim_time)


def wide_combat_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wide_combat(t.fact_combat, t.dim_hero, t.dim_context, t.dim_scenario, t.dim_time)


def combined_rows(spark: SparkSession, root: str) -> DataFrame:
    return union_sources(wide_rows(spark, root), wide_combat_rows(spark, root))


# The wide rate rows as a DuckDB common table expression named ``wide``.
WIDE_CTE = """
WITH wide AS (
  SELECT f.hero_id, f.context_id, f.scenario_id, f.time_id,
         h.hero, h.role, c.platform, c.game_mode, c.tier, s.region, s.map_name,
         t.snapshot_date, t.snapshot_time, t.day_name,
         dayofweek(t.snapshot_date) IN (0, 6) AS is_weekend,
         f.win_rate, f.pick_rate,
         CAST(f.win_rate * 100 AS BIGINT) AS win_h, CAST(f.pick_rate * 100 AS BIGINT) AS pick_h
  FROM fact_rates f
  JOIN dim_hero h ON f.hero_id = h.hero_id
  JOIN dim_context c ON f.context_id = c.context_id
  JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  JOIN dim_time t ON f.time_id = t.time_id
)
"""


def sql_round_mean(h: str, digits: int = 2) -> str:
    """DuckDB text for the half-up rounded mean of a hundredths column."""
    k = 10 ** (2 - digits)
    return (f"CAST(floor((2 * sum({h}) + {k} * count({h})) / (2.0 * {k} * count({h})))"
            f" / {10 ** digits}.0 AS DOUBLE)")
