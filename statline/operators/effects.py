"""What a patch did to each hero, with an interval that tells an effect from day-to-day variation."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.numeric import mean_parts
from statline.operators.patches import with_release

EFFECT = "released_on date, hero string, days_before long, days_after long, change double, low double, high double"


def redrawn_means(sums: np.ndarray, counts: np.ndarray, redraws: int, rng: np.random.Generator) -> np.ndarray:
    """Means over as many days as there are, drawn with replacement; sums and counts are whole, so equal means are equal."""
    out, at = [], 0
    while at < redraws:
        size = min(redraws - at, max(1, 1_000_000 // len(sums)))
        drawn = rng.integers(0, len(sums), (size, len(sums)))
        out.append(sums[drawn].sum(axis=1) / counts[drawn].sum(axis=1))
        at += size
    return np.concatenate(out) / 100


def patch_effects(wide: DataFrame, patches: DataFrame, min_days: int = 5, redraws: int = 4000) -> DataFrame:
    """Each hero's change of mean win rate at each patch, and the middle 95% of what other draws of days would give.

    The periods are those of ``patch_comparison``. Facts are first reduced to whole sums per hero and day, so a task gets
    the days of two periods of one hero. Draws depend on the hero and the release date only. With fewer than
    ``min_days`` days in a period there is no interval.
    """
    def effect(rows: pd.DataFrame) -> pd.DataFrame:
        released, hero = rows["released_on"].iloc[0], rows["hero"].iloc[0]
        sides = [rows[rows["after"] == after].sort_values("snapshot_date") for after in (False, True)]
        days, low, high = [len(s) for s in sides], np.nan, np.nan
        if not min(days):
            return pd.DataFrame(columns=[c.split()[0] for c in EFFECT.split(", ")], dtype=object)
        means = [s["win_s"].sum() / s["win_n"].sum() / 100 for s in sides]
        if min(days) >= min_days:
            rng = np.random.default_rng(zlib.crc32(f"{released} {hero}".encode()))
            before, after = (redrawn_means(s["win_s"].to_numpy(), s["win_n"].to_numpy(), redraws, rng) for s in sides)
            low, high = np.quantile(after - before, [0.025, 0.975], method="inverted_cdf")
        return pd.DataFrame([[released, hero, *days, means[1] - means[0], low, high]], columns=[c.split()[0] for c in EFFECT.split(", ")])

    daily = with_release(wide.where("hero is not null and win_rate is not null"), patches).groupBy("release", "hero", "snapshot_date").agg(*mean_parts("win_rate", "win"))
    # A handful of release dates, so one ordered window is bounded.
    dates = patches.where("released_on is not null").select("released_on").distinct()
    dates = dates.withColumn("earlier", F.lag("released_on").over(Window.orderBy("released_on")))
    sides = dates.select("released_on", F.inline(F.array(F.struct(F.lit(False).alias("after"), F.col("earlier").alias("period")),
                                                         F.struct(F.lit(True).alias("after"), F.col("released_on").alias("period")))))
    found = daily.join(sides, F.col("release").eqNullSafe(F.col("period"))).groupBy("released_on", "hero").applyInPandas(effect, EFFECT)
    low, high = (F.when(~F.isnan(c), F.col(c)) for c in ("low", "high"))
    return patches.select("patch_id", "version", "released_on").distinct().join(found, "released_on").select(
        "patch_id", "version", "released_on", "hero", "days_before", "days_after", "change", low.alias("low"), high.alias("high"), ((low > 0) | (high < 0)).alias("clear"))
