"""The leading hero for every combination of dashboard filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.numeric import mean_parts

FILTERS = ["platform", "region", "tier", "map_name", "role"]


def leader_cube(wide: DataFrame) -> DataFrame:
    """For each setting of the filters (a value, or null for open) the hero with the highest mean win rate.

    Facts are reduced to one row per hero and full setting first; only these small cells are summed up for all
    combinations. Means are compared as they are, ties go to the first hero by name.
    """
    cells = wide.where("hero is not null and win_rate is not null").groupBy(*FILTERS, "hero").agg(*mean_parts("win_rate", "win"))
    # A cube over names of its own: a null in the result is an open filter, and values that are null count only there.
    names = [f"{c}_" for c in FILTERS]
    sets = cells.select(*[F.struct(F.col(c).alias("value")).alias(n) for c, n in zip(FILTERS, names)], "hero", "win_s", "win_n")
    settings = [[*kept, "hero"] for size in range(len(names) + 1) for kept in combinations(names, size)]
    summed = sets.groupingSets(settings, *names, "hero").agg(F.sum("win_s").alias("s"), F.sum("win_n").alias("rows"))
    for name in names:
        summed = summed.where(F.col(name).isNull() | F.col(f"{name}.value").isNotNull())
    setting = Window.partitionBy(*names)
    best = setting.orderBy(F.col("mean_win").desc(), "hero")
    ranked = summed.withColumn("mean_win", F.col("s") / F.col("rows") / 100)
    ranked = ranked.select("*", F.row_number().over(best).alias("place"), F.lead("mean_win").over(best).alias("second"), F.count("*").over(setting).alias("heroes")).where("place = 1")
    return ranked.select(*[F.col(f"{n}.value").alias(c) for c, n in zip(FILTERS, names)], "hero", "mean_win", "rows", "heroes", (F.col("mean_win") - F.col("second")).alias("lead"))
