"""Combat measures: per-hero means and headline figures over combined sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators.filters import NO_FILTERS, Filters
from statline.operators.ranking import top_k
from statline.operators.star import COMBAT_MEASURES


def combat_by_hero(combat: DataFrame, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    """Per hero: rows and mean combat measures; the top n by eliminations are ranked."""
    g = filters.apply(combat).where(F.col("hero").isNotNull()).groupBy("hero").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("eliminations_avg").alias("eliminations"), F.avg("deaths_avg").alias("deaths"),
        F.avg("damage_avg").alias("damage"), F.avg("healing_avg").alias("healing"))
    ranked = top_k(g, [F.col("eliminations").desc_nulls_last(), "hero"], n).select("hero", "rank")
    # At most n ranked heroes, so the broadcast side is bounded.
    return g.join(F.broadcast(ranked), "hero", "left").select(
        "hero", "rows", "eliminations", "deaths", "damage", "healing", "rank")


def combat_kpis(combined: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Rows of both sources, distinct heroes, mean win of rate rows, mean eliminations."""
    rows = filters.apply(combined)
    per_hero = rows.groupBy("hero").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("win_rate").alias("ws"), F.count("win_rate").alias("wn"),
        F.sum("eliminations_avg").alias("es"), F.count("eliminations_avg").alias("en"))
    return per_hero.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count("hero").cast("long").alias("heroes"),
        (F.sum("ws") / F.sum("wn")).alias("mean_win"),
        (F.sum("es") / F.sum("en")).alias("mean_eliminations"))


def combat_win_link(fact_combat: DataFrame, fact_rates: DataFrame, dim_hero: DataFrame) -> DataFrame:
    """Per role, the correlation of each combat measure with the win rate of the same cell.

    Pairs with a missing, NaN or endless measure or no win rate don't count. Without two different
    values on both sides there is no correlation.
    """
    ids = ["hero_id", "context_id", "scenario_id", "time_id"]
    roles = dim_hero.where(F.col("role").isNotNull()).select("hero_id", "role")
    pairs = (fact_combat.join(fact_rates.select(*ids, F.col("win_rate").cast("double").alias("win")), ids)
             .join(roles, "hero_id"))
    usable = {m: F.when(F.col("win").isNotNull() & ~F.isnan(m) & (F.abs(m) != float("inf")), F.col(m)) for m in COMBAT_MEASURES}
    # Measures are taken as shares of their largest value, so that squares of very large or small ones stay numbers.
    largest = pairs.groupBy(F.col("role").alias("of_role")).agg(*[F.max(F.abs(x)).alias(f"largest_{m}") for m, x in usable.items()])
    figures = []
    for m, value in usable.items():
        x, y = F.try_divide(value, f"largest_{m}"), F.when(value.isNotNull(), F.col("win"))
        link = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        varied = (F.min(value) < F.max(value)) & (F.min(y) < F.max(y))
        figures.append(F.struct(F.lit(m).alias("measure"), F.count(value).alias("pairs"),
                                F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), link))).alias("correlation")).alias(m))
    # A handful of roles.
    scaled = pairs.join(F.broadcast(largest), F.col("role") == F.col("of_role"))
    return scaled.groupBy("role").agg(*figures).select("role", F.inline(F.array(*COMBAT_MEASURES)))
