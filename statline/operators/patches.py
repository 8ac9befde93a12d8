"""What game patches changed: heroes before and after each, and who dominates under each.

A patch is in force from its release to the day before the next one. The release dates are a short
list that goes with the rows as one array, so finding a row's patch needs no join with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.numeric import mean_parts, ratio_mean
from statline.operators.ranking import attach_scalar, rate_means, roll_up
from statline.session import stored

SLICES = ["platform", "region", "tier", "map_name"]


def with_release(rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Add ``release``: the last release date up to the row's day, null before the first."""
    releases = patches.agg(F.collect_set("released_on").alias("releases"))
    dated = attach_scalar(rows.where(F.col("snapshot_date").isNotNull()), releases)
    past = F.filter("releases", lambda day: day <= F.col("snapshot_date"))
    return dated.withColumn("release", F.array_max(past)).drop("releases")


def patch_comparison(wide: DataFrame, patches: DataFrame) -> DataFrame:
    """Each hero's means in the period that a patch opened and in the one before it.

    Patches released on one day share both periods; a patch without a date is left out.
    """
    cells = rate_means(with_release(wide, patches), ["release", "hero"])
    dates = patches.where("released_on is not null").select("released_on").distinct()
    # One row per release date, so a single ordered window is bounded.
    dates = dates.withColumn("earlier", F.lag("released_on").over(Window.orderBy("released_on")))
    sides = (patches.select("patch_id", "version", "released_on").distinct().join(dates, "released_on")
             .select("patch_id", "version", "released_on", F.explode(F.array(
                 F.struct(F.lit(False).alias("after"), F.col("earlier").alias("period")),
                 F.struct(F.lit(True).alias("after"), F.col("released_on").alias("period")))).alias("side")))
    joined = sides.join(cells, F.col("side.period").eqNullSafe(F.col("release")))
    means = [F.max(F.when(F.col("side.after") == after, F.col(f"mean_{rate}"))).alias(f"{rate}_{name}")
             for rate in ("win", "pick") for after, name in ((False, "before"), (True, "after"))]
    g = joined.groupBy("patch_id", "version", "released_on", "hero").agg(*means)
    return g.select("patch_id", "version", "released_on", "hero",
                    "win_before", "win_after", (F.col("win_after") - F.col("win_before")).alias("win_change"),
                    "pick_before", "pick_after", (F.col("pick_after") - F.col("pick_before")).alias("pick_change"))


def patch_meta_evolution(wide: DataFrame, patches: DataFrame) -> DataFrame:
    """Heroes above the average on both rates, per patch and platform, region, tier or map.

    ``is_new`` compares with the latest earlier patch that has rows. Means are compared to nine
    decimals, since sums of doubles differ in the last digits.
    """
    cells = stored(with_release(wide, patches).where("release is not null")
                   .groupBy("release", "hero", *SLICES)
                   .agg(*mean_parts("win_rate", "win"), *mean_parts("pick_rate", "pick"),
                        F.count(F.lit(1)).alias("rows")))
    slices = F.array(*[F.struct(F.lit(s).alias("dimension"), F.col(s).alias("value")) for s in SLICES])
    heroes = roll_up(cells.select("*", F.inline(slices)).where("value is not null"),
                     ["release", "dimension", "value", "hero"])
    one_slice = Window.partitionBy("release", "dimension", "value")
    above = [F.round(f"mean_{r}", 9) > F.round(F.avg(f"mean_{r}").over(one_slice), 9) for r in ("win", "pick")]
    dominating = heroes.withColumn("dominates", above[0] & above[1]).where("dominates")

    in_data = cells.select("release").distinct()
    in_data = in_data.withColumn("earlier", F.lag("release").over(Window.orderBy("release")))
    own = Window.partitionBy("dimension", "value", "hero").orderBy("release")
    last = F.lag("release").over(own)
    in_force = (patches.where("released_on is not null").groupBy(F.col("released_on").alias("release"))
                .agg(F.max("patch_id").alias("patch_id"), F.max_by("version", "patch_id").alias("version")))
    return (dominating.withColumn("last", last).join(in_data, "release").join(in_force, "release")
            .select("patch_id", "version", "dimension", "value", "hero", "mean_win", "mean_pick",
                    F.when(F.col("earlier").isNotNull(), ~F.col("last").eqNullSafe(F.col("earlier"))).alias("is_new")))
