"""Heroes that no other hero beats in win rate, popularity and steadiness at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.numeric import hundredths

SLICE = ["platform", "region", "tier"]


def undominated_heroes(wide: DataFrame) -> DataFrame:
    """Per platform, region and tier, the heroes for which no other is at least as good in all three and better in one.

    Heroes need two win rates and one pick rate. Variances come from whole sums, so equal ones compare equal. Facts are
    reduced to one row per slice and hero before heroes are compared within their slice.
    """
    win = hundredths("win_rate")
    squares = wide.groupBy(*SLICE, "hero").agg(F.sum(win.cast("decimal(20,0)") * win).alias("squares"), F.sum(win).alias("s"), F.count(win).alias("n"),
                                               F.sum(hundredths("pick_rate")).alias("p"), F.count("pick_rate").alias("picks")).where("hero is not null and n > 1 and picks > 0")
    variance = (F.col("squares") * F.col("n") - F.col("s").cast("decimal(38,0)") * F.col("s")).cast("double") / (F.col("n").cast("double") * (F.col("n") - 1))
    heroes = squares.select(*SLICE, "hero", (F.col("s") / F.col("n") / 100).alias("mean_win"), (F.col("p") / F.col("picks") / 100).alias("mean_pick"), (F.sqrt(variance) / 100).alias("spread"))
    a, b = heroes.alias("a"), heroes.alias("b")
    same_slice = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SLICE]
    at_least = [F.col("b.mean_win") >= F.col("a.mean_win"), F.col("b.mean_pick") >= F.col("a.mean_pick"), F.col("b.spread") <= F.col("a.spread")]
    better = (F.col("b.mean_win") > F.col("a.mean_win")) | (F.col("b.mean_pick") > F.col("a.mean_pick")) | (F.col("b.spread") < F.col("a.spread"))
    beaten = better
    for condition in same_slice + at_least:
        beaten &= condition
    return a.join(b, beaten, "left_anti")
