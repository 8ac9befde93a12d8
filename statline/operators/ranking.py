"""Group means, top-k and top-k per group.

Every ranking carries explicit tie-breakers, so results never depend on
partitioning. Top-k over a whole frame plans as ``TakeOrderedAndProject``
(each partition keeps only k candidates); top-k per group filters on
``row_number`` so Spark inserts a ``WindowGroupLimit`` before its shuffle.
Both run on aggregated frames, never on raw rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.numeric import mean_parts, ratio_mean, rounded_mean


def rate_means(df: DataFrame, keys: Sequence[str], win: str = "win_rate",
               pick: str = "pick_rate") -> DataFrame:
    """Per group: exact means of the two rates and the row count.

    Keeps ``win_s``/``win_n`` and ``pick_s``/``pick_n`` (hundredths sums and
    value counts) so callers can round exactly. Partial aggregation runs
    before the shuffle, so a hot key costs one row per partition.
    """
    out = df.groupBy(*keys).agg(
        *mean_parts(win, "win"), *mean_parts(pick, "pick"), F.count(F.lit(1)).alias("rows"))
    return (out.withColumn("mean_win", ratio_mean("win_s", "win_n"))
               .withColumn("mean_pick", ratio_mean("pick_s", "pick_n")))


def roll_up(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same as ``rate_means`` over the rows behind ``cells``, from the cells' exact parts."""
    parts = ["win_s", "win_n", "pick_s", "pick_n", "rows"]
    out = cells.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in parts])
    return (out.withColumn("mean_win", ratio_mean("win_s", "win_n"))
               .withColumn("mean_pick", ratio_mean("pick_s", "pick_n")))


def with_rounded(df: DataFrame, digits: int, names: Sequence[str] = ("win", "pick")) -> DataFrame:
    """Replace ``mean_<name>`` by its half-up rounding from the exact parts."""
    for name in names:
        df = df.withColumn(f"mean_{name}", rounded_mean(f"{name}_s", f"{name}_n", digits))
    return df


def _order(by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in by]


def top_k(df: DataFrame, by: Sequence[Column | str], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered 1..k when ``rank`` is set."""
    order = _order(by)
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    # The limited frame holds at most k rows; numbering them needs one partition.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], by: Sequence[Column | str], k: int,
                    rank: str = "rank") -> DataFrame:
    """Ranks 1..k within each group, by the given order."""
    w = Window.partitionBy(*group).orderBy(*_order(by))
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
              .where(F.col(rank) <= k))


def rank_all(df: DataFrame, by: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """Number every row of a small, aggregated frame in the given order."""
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*_order(by))).cast("int"))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row.

    The one-row side is broadcast, so this is a map-side nested-loop join
    with exactly one partner per row.
    """
    return df.join(F.broadcast(one_row), how="inner")
