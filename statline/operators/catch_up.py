"""Cells of cleaned observations with warehouse ids, where the dimensions may still lack entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.calendar import SNAPSHOT_TIME
from statline.operators import dimensions as D
from statline.operators.enrich import roster_slugs
from statline.operators.ranking import attach_scalar

CONTEXT = ["platform", "game_mode", "tier"]
SCENARIO = ["map_name", "region"]


def with_hero(cleaned: DataFrame, roster: DataFrame, mode_queue: DataFrame) -> DataFrame:
    """Add each row's roster hero, and ``problem``: why it can't be loaded, null if it can."""
    heroes = roster_slugs(roster).groupBy("slug").agg(F.min_by("hero", "ordinal").alias("hero"))
    queues = mode_queue.select("queue").distinct().withColumn("known_queue", F.lit(True))
    found = cleaned.join(heroes, "slug", "left").join(F.broadcast(queues), "queue", "left")
    problem = (F.when(F.coalesce("platform", F.lit("")) == "", "no platform")
               .when(F.coalesce("region", F.lit("")) == "", "no region")
               .when(F.col("hero").isNull(), "unknown slug")
               .when(F.col("known_queue").isNull(), "unknown queue"))
    return found.withColumn("problem", problem).drop("known_queue")


def every_cell(rows: DataFrame, mode_queue: DataFrame, dim_scenario: DataFrame) -> DataFrame:
    """Each row once per game mode of its queue and map, whatever the dimensions combine.

    The maps are a dimension's value list, so they go with the rows as one array.
    """
    maps = dim_scenario.agg(F.collect_set("map_name").alias("maps"))
    return (attach_scalar(rows.join(F.broadcast(mode_queue), "queue"), maps)
            .withColumn("map_name", F.explode("maps")).drop("maps"))


def complete_dimensions(cells: DataFrame, roster: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with an entry for everything that the cells name; existing ids stay as they are."""
    known = roster.join(cells.select("hero").distinct(), "hero", "left_semi").groupBy("hero").agg(
        F.min("ordinal").alias("ordinal"), F.min_by("role", "ordinal").alias("role"))
    heroes, _ = D.add_missing_heroes(dims["dim_hero"], known)
    out = {"dim_hero": heroes, "dim_time": D.load_time_dimension(dims["dim_time"], cells.select("snapshot_date"))}
    for name, keys, column in (("dim_context", CONTEXT, "context_id"), ("dim_scenario", SCENARIO, "scenario_id")):
        fresh = D.number_new(dims[name], D.new_keys(dims[name], cells, keys), column, keys)
        out[name] = dims[name].select(column, *keys).unionByName(fresh)
    return out


def with_ids(cells: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add the four ids, each the smallest where a dimension repeats an entry."""
    times = dims["dim_time"].where(F.col("snapshot_time") == SNAPSHOT_TIME)
    for dim, keys, column in ((dims["dim_hero"], ["hero"], "hero_id"), (dims["dim_context"], CONTEXT, "context_id"),
                              (dims["dim_scenario"], SCENARIO, "scenario_id"), (times, ["snapshot_date"], "time_id")):
        ids = dim.groupBy(*[F.col(k).alias(f"its_{k}") for k in keys]).agg(F.min(column).alias(column))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"its_{k}")) for k in keys])
        cells = cells.join(ids, same).drop(*[f"its_{k}" for k in keys])
    return cells
