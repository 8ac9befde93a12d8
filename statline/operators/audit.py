"""Checks of a stored star schema: broken references, repeated keys, unusable values, missing days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.operators.star import COMBAT_MEASURES

IDS = {"hero": "hero_id", "context": "context_id", "scenario": "scenario_id", "time": "time_id"}
DIMENSION_KEYS = {
    "dim_hero": ["hero"],
    "dim_context": ["platform", "game_mode", "tier"],
    "dim_scenario": ["map_name", "region"],
    "dim_time": ["snapshot_date", "snapshot_time"],
}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def bad_rates() -> Column:
    """A missing rate, or one outside 0 to 100."""
    return _any([F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 100) for c in ("win_rate", "pick_rate")])


def bad_measures() -> Column:
    """A combat measure that is no number, endless or negative; a missing one is fine."""
    return _any([F.coalesce(F.isnan(c) | (F.col(c) < 0) | (F.col(c) == float("inf")), F.lit(False))
                 for c in COMBAT_MEASURES])


def _results(counts: DataFrame, table: str, checks: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("failing"))
                     for c in checks])
    return counts.select(F.inline(rows)).select("check", F.lit(table).alias("table"), "failing",
                                                (F.col("failing") == 0).alias("passed"))


def audit_fact(fact: DataFrame, dimensions: dict[str, DataFrame], table: str, bad: Column,
               by_day: bool = False) -> DataFrame:
    """One pass over a fact: its keys are counted first, and the counts meet the dimensions."""
    keys = fact.groupBy(*IDS.values()).agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad"))
    for name, column in IDS.items():
        known = dimensions[f"dim_{name}"].where(F.col(column).isNotNull()).groupBy(column)
        day = [F.min("snapshot_date").alias("day")] if name == "time" else []
        keys = keys.join(known.agg(F.lit(True).alias(f"in_{name}"), *day), column, "left")
    orphans = [F.sum(F.when(F.col(f"in_{name}").isNull(), F.col("n"))).alias(f"orphan_{name}") for name in IDS]
    # The set of days has one entry per calendar day.
    gaps = F.datediff(F.max("day"), F.min("day")) + 1 - F.size(F.collect_set("day"))
    counts = keys.agg(*orphans, F.sum(F.col("n") - 1).alias("repeated_key"), F.sum("bad").alias("bad_value"),
                      gaps.alias("missing_day"))
    checks = [*[f"orphan_{name}" for name in IDS], "repeated_key", "bad_value"]
    return _results(counts, table, [*checks, "missing_day"] if by_day else checks)


def audit_dimension(dimension: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first of each natural key."""
    keys = dimension.groupBy(*DIMENSION_KEYS[table]).agg(F.count(F.lit(1)).alias("n"))
    return _results(keys.agg(F.sum(F.col("n") - 1).alias("repeated_key")), table, ["repeated_key"])


def warehouse_audit(fact_rates: DataFrame, fact_combat: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """All checks of both facts and the four dimensions, one row each, passed or not."""
    parts = [audit_fact(fact_rates, dimensions, "fact_rates", bad_rates(), by_day=True),
             audit_fact(fact_combat, dimensions, "fact_combat", bad_measures()),
             *[audit_dimension(dimensions[name], name) for name in DIMENSION_KEYS]]
    return reduce(DataFrame.unionByName, parts)
