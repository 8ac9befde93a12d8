"""Small summaries of each day that answer questions about any period without reading facts.

A summary holds sketches that can be merged: one of the win rates, whose quantiles are off by less than a
hundredth of the rows, and one of the heroes seen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.numeric import hundredths

#: Sizes of the sketches: ranks are off by about 0.3%, counts of heroes by about 0.8% (none up to some hundreds).
QUANTILE_SIZE, DISTINCT_SIZE = 1600, 14


def summarise_days(wide: DataFrame) -> DataFrame:
    """One row per day and role: rows with a win rate, a sketch of these rates and one of the heroes."""
    rows = wide.where("role is not null and win_rate is not null and snapshot_date is not null")
    return rows.groupBy("snapshot_date", "role").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_bigint(hundredths("win_rate"), F.lit(QUANTILE_SIZE)).alias("rates"),
        F.hll_sketch_agg("hero", F.lit(DISTINCT_SIZE)).alias("heroes"))


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """Every calendar month and year that has a summary."""
    starts = F.explode(F.array(*[F.struct(F.trunc("snapshot_date", unit).alias("first_day"), F.lit(months).alias("months")) for unit, months in (("month", 1), ("year", 12))]))
    return summaries.select(starts.alias("p")).distinct().select("p.first_day", F.date_sub(F.add_months("p.first_day", F.col("p.months")), 1).alias("last_day"))


def listed_periods(summaries: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    """The given first and last days as a table; a range given twice counts once."""
    return summaries.sparkSession.createDataFrame(ranges, "first_day date, last_day date").distinct()


def period_quantiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Quartiles of win rate and number of heroes per period and role, from merged summaries.

    Periods are spelled out as days, of which there are few, so each meets its summaries by an equal day.
    """
    known = summaries.agg(F.min("snapshot_date").alias("min"), F.max("snapshot_date").alias("max"))
    first, last = F.greatest("first_day", "min"), F.least("last_day", "max")
    days = periods.join(F.broadcast(known)).where(first <= last).select("first_day", "last_day", F.explode(F.sequence(first, last)).alias("snapshot_date"))
    merged = days.join(summaries, "snapshot_date").groupBy("first_day", "last_day", "role").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("rates").alias("rates"), F.hll_union_agg("heroes").alias("heroes"))
    quartiles = [(F.kll_sketch_get_quantile_bigint("rates", F.lit(p)) / 100).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return merged.select("first_day", "last_day", "role", "rows", *quartiles, F.hll_sketch_estimate("heroes").alias("heroes"))
