"""A ranking that does not favour heroes whose few rows happen to be extreme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.numeric import hundredths, mean_parts, ratio_mean
from statline.operators.ranking import attach_scalar
from statline.session import stored


def _with_shrunk(heroes: DataFrame, rate: str) -> DataFrame:
    """Add ``shrunk_<rate>``: the hero's mean, drawn towards the mean of all rows the more, the fewer rows it has.

    How far follows from the variance within heroes and the variance between their true means, both estimated
    from all heroes. The rates of a hero are known by their count, sum and sum of squares, in whole hundredths.
    """
    n, s, q = (F.col(f"{rate}_{part}") for part in ("n", "s", "q"))
    mean = s / n
    own = F.when(n > 0, (q * n - s.cast("decimal(38,0)") * s).cast("double") / n)
    overall = heroes.agg(F.sum(n).alias("rows"), (F.sum(s) / F.sum(n)).alias("overall"), F.sum(own).alias("within"), F.count_if(n > 0).alias("k"), F.sum(n.cast("double") * n).alias("squares"))
    joined = attach_scalar(heroes, overall)
    between = attach_scalar(heroes, overall.select("overall")).agg(F.sum(n * (mean - F.col("overall")) ** 2).alias("between"))
    within = F.try_divide("within", F.col("rows") - F.col("k"))
    spread = F.greatest(F.lit(0.0), F.try_divide(F.col("between") - (F.col("k") - 1) * within, F.col("rows") - F.col("squares") / F.col("rows")))
    shrunk = F.col("overall") + (mean - F.col("overall")) * F.try_divide(spread, spread + within / n)
    return attach_scalar(joined, between).withColumn(f"shrunk_{rate}", F.when(n > 0, F.coalesce(shrunk, mean) / 100)).select(*heroes.columns, f"shrunk_{rate}")


def _above_average(column: str) -> Column:
    """Whether a value is above the plain mean of its column, up to rounding errors."""
    return F.round(column, 9) > F.round(F.avg(column).over(Window.partitionBy()), 9)


def shrunk_ranking(wide: DataFrame) -> DataFrame:
    """Heroes by their shrunk mean win rate; overpowered ones are above average in win and pick rate.

    The facts are read once and reduced to one row per hero.
    """
    squares = [F.sum(hundredths(f"{rate}_rate").cast("decimal(20,0)") * hundredths(f"{rate}_rate")).alias(f"{rate}_q") for rate in ("win", "pick")]
    heroes = stored(wide.where("hero is not null").groupBy("hero").agg(*mean_parts("win_rate", "win"), *mean_parts("pick_rate", "pick"), *squares))
    both = _with_shrunk(_with_shrunk(heroes, "win"), "pick").where("win_n > 0")
    # One row per hero, so windows over all of them are small.
    order = Window.orderBy(F.round("shrunk_win", 9).desc(), "hero")
    return both.select(F.row_number().over(order).alias("ranking"), "hero", F.col("win_n").alias("rows"), ratio_mean("win_s", "win_n").alias("mean_win"), "shrunk_win", "shrunk_pick",
                       F.coalesce(_above_average("shrunk_win") & _above_average("shrunk_pick"), F.lit(False)).alias("overpowered"))
