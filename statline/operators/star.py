"""Star joins from the fact tables to their dimensions, and the union of sources.

Dimensions are small next to the facts, but this code never forces a
broadcast: Catalyst broadcasts a dimension only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run
time), falling back to a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.calendar import is_weekend

WIDE_COLUMNS = [
    "hero_id", "context_id", "scenario_id", "time_id",
    "hero", "role", "platform", "game_mode", "tier", "region", "map_name",
    "snapshot_date", "snapshot_time", "day_name", "is_weekend",
]

COMBAT_MEASURES = ["eliminations_avg", "deaths_avg", "damage_avg", "healing_avg"]


def star_join(fact: DataFrame, dim_hero: DataFrame, dim_context: DataFrame,
              dim_scenario: DataFrame, dim_time: DataFrame,
              measures: list[str]) -> DataFrame:
    """Inner-join a fact to its four dimensions; orphan facts drop out.

    When the fact carries ``snapshot_date`` (a date-partitioned fact), the
    time join also matches on it, so a date predicate on the result reaches
    the fact's partition folders as well as the time dimension.
    """
    hero = dim_hero.select("hero_id", "hero", "role")
    ctx = dim_context.select("context_id", "platform", "game_mode", "tier")
    scen = dim_scenario.select("scenario_id", "map_name", "region")
    tim = dim_time.select("time_id", "snapshot_date", "snapshot_time", "day_name")
    time_keys = ["time_id", "snapshot_date"] if "snapshot_date" in fact.columns else ["time_id"]
    joined = (fact.join(hero, "hero_id")
              .join(ctx, "context_id")
              .join(scen, "scenario_id")
              .join(tim, time_keys))
    return joined.select(
        *WIDE_COLUMNS[:-1],
        is_weekend(F.col("snapshot_date")).alias("is_weekend"),
        *measures,
    )


def wide_rates(fact_rates: DataFrame, dim_hero: DataFrame, dim_context: DataFrame,
               dim_scenario: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The wide rate rows: every fact row with its dimension attributes."""
    return star_join(fact_rates, dim_hero, dim_context, dim_scenario, dim_time,
                     ["win_rate", "pick_rate"])


def wide_combat(fact_combat: DataFrame, dim_hero: DataFrame, dim_context: DataFrame,
                dim_scenario: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The wide combat rows; repeated fact rows stay repeated."""
    return star_join(fact_combat, dim_hero, dim_context, dim_scenario, dim_time,
                     COMBAT_MEASURES)


UNION_COLUMNS = ["source", "hero", "role", "platform", "game_mode", "region", "map_name",
                 "snapshot_date", "win_rate", "pick_rate", *COMBAT_MEASURES]


def union_sources(wide_rates_df: DataFrame, wide_combat_df: DataFrame) -> DataFrame:
    """Stack rate and combat rows by name, tagged ``rates`` and ``stats``; duplicates kept."""
    rates = (wide_rates_df
             .withColumn("win_rate", F.col("win_rate").cast("double"))
             .withColumn("pick_rate", F.col("pick_rate").cast("double"))
             .select(F.lit("rates").alias("source"),
                     *[c for c in UNION_COLUMNS[1:] if c in ("hero", "role", "platform", "game_mode",
                                                             "region", "map_name", "snapshot_date",
                                                             "win_rate", "pick_rate")]))
    combat = wide_combat_df.select(
        F.lit("stats").alias("source"), "hero", "role", "platform", "game_mode", "region",
        "map_name", "snapshot_date", *COMBAT_MEASURES)
    return rates.unionByName(combat, allowMissingColumns=True).select(UNION_COLUMNS)
