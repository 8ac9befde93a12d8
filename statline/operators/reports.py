"""The three day reports and the post-load gate.

Each report reads only the wide rows of its run date; on a date-partitioned
fact the date predicate prunes every other partition before the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.numeric import mean_parts, rounded_difference, rounded_mean
from statline.operators.filters import DateLike, as_of_day
from statline.operators.ranking import rate_means, top_k_per_group, with_rounded


def latest_date(wide: DataFrame):
    """The largest snapshot_date among the rows (one value, or None when empty)."""
    return wide.agg(F.max("snapshot_date")).first()[0]


def rows_of_day(wide: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Wide rows dated ``as_of``; without a date, the latest day present.

    The latest day is resolved first and applied as a literal, so on a
    date-partitioned fact the report reads one partition.
    """
    if as_of is None:
        as_of = latest_date(wide)
        if as_of is None:
            return wide.where(F.lit(False))
    return as_of_day(wide, as_of)


def day_summaries(wide: DataFrame, top: int = 10) -> DataFrame:
    """Top heroes of each day by mean win rate, with mean pick and rank.

    Ranked on the unrounded mean (nulls last, ties by hero); the means are
    reported rounded half up to two decimals.
    """
    means = rate_means(wide, ["snapshot_date", "hero", "role"])
    ranked = top_k_per_group(
        means, ["snapshot_date"],
        [F.col("mean_win").desc_nulls_last(), "hero", F.col("role").asc_nulls_last()],
        top, rank="ranking")
    return with_rounded(ranked, 2).select(
        "snapshot_date", "hero", "role", "mean_win", "mean_pick", "ranking")


def daily_summary(wide: DataFrame, as_of: DateLike = None, top: int = 10) -> DataFrame:
    """The summary of one day, by default the latest."""
    return day_summaries(rows_of_day(wide, as_of), top)


def platform_gap(wide: DataFrame, as_of: DateLike = None, first: str = "PC",
                 second: str = "Console") -> DataFrame:
    """Per hero on the run date: mean win on two platforms and their difference.

    The difference is taken exactly before rounding. Heroes without a mean on
    the first platform drop; a missing second mean gives nulls.
    """
    day = rows_of_day(wide, as_of)
    on_first = F.when(F.col("platform") == F.lit(first), F.col("win_rate"))
    on_second = F.when(F.col("platform") == F.lit(second), F.col("win_rate"))
    g = day.groupBy("snapshot_date", "hero", "role").agg(
        *mean_parts(on_first, "a"), *mean_parts(on_second, "b"))
    return (g.where(F.col("a_n") > 0)
             .select("snapshot_date", "hero", "role",
                     rounded_mean("a_s", "a_n", 2).alias("win_pc"),
                     rounded_mean("b_s", "b_n", 2).alias("win_console"),
                     rounded_difference(F.col("a_s"), F.col("a_n"), F.col("b_s"), F.col("b_n"), 2)
                     .alias("diff")))


def role_ranking(wide: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Mean win and pick per (role, hero) on the run date, by role then win descending."""
    day = rows_of_day(wide, as_of).where(F.col("role").isNotNull())
    means = rate_means(day, ["snapshot_date", "role", "hero"])
    ordered = means.orderBy("role", F.col("mean_win").desc_nulls_last(), "hero")
    return with_rounded(ordered, 2).select("snapshot_date", "role", "hero", "mean_win", "mean_pick")


def validate_counts(fact_rows: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Two gate rows (facts, summary) with their counts and whether each is non-zero."""
    facts = fact_rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("facts").alias("check"), "rows")
    summ = summary_rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("summary").alias("check"), "rows")
    return facts.unionByName(summ).withColumn("passed", F.col("rows") > 0)


def validate_load(wide: DataFrame, as_of: DateLike = None) -> DataFrame:
    """The post-load gate for a run date: the day's wide rows and summary rows."""
    as_of = as_of or latest_date(wide)
    return validate_counts(rows_of_day(wide, as_of), daily_summary(wide, as_of))


class ValidationFailed(RuntimeError):
    """Raised after the gate's result is written when a check does not pass."""


def raise_on_failure(checks: DataFrame) -> None:
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise ValidationFailed("checks failed: " + ", ".join(failed))
