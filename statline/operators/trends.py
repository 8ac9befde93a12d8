"""Time-series operators: daily trend of top heroes, linear forecast, change
between the two halves of a period, and the per-hero report card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.numeric import hundredths, mean_parts, ratio_mean
from statline.operators.aggregates import (_only_top, place_in_quadrants, rank_latest_day,
                                           top_hero_cells, top_heroes_by)
from statline.operators.filters import NO_FILTERS, Filters
from statline.operators.ranking import rate_means, roll_up, top_k
from statline.session import stored


def daily_trend_top(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 5) -> DataFrame:
    """Daily mean win of the top n heroes; days without a value stay missing."""
    g = top_hero_cells(filters.apply(wide), n, "snapshot_date").where(F.col("win_n") > 0)
    return g.select("hero", "snapshot_date", "mean_win")


def tier_trend(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 5) -> DataFrame:
    """Daily mean win per skill tier for the top n heroes, against their all-tier mean.

    ``vs_all_tiers`` is the tier's daily mean minus the hero's mean over all
    tiers that day, so a hero whose strength moves between tiers shows a
    drifting gap. Cells are aggregated to (hero, tier, day) before the window,
    which then spans only the tiers of one hero and day.
    """
    rows = filters.apply(wide).where(F.col("tier").isNotNull())
    picked = _only_top(rows, top_heroes_by(rows, n))
    g = rate_means(picked, ["hero", "tier", "snapshot_date"]).where(F.col("win_n") > 0)
    day = Window.partitionBy("hero", "snapshot_date")
    all_tiers = ratio_mean(F.sum("win_s").over(day), F.sum("win_n").over(day))
    return g.select("hero", "tier", "snapshot_date", "mean_win",
                    (F.col("mean_win") - all_tiers).alias("vs_all_tiers"))


def day_over_day_change(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per hero and day with a value: mean win, and its change since the hero's previous day.

    Daily means are aggregated first; the window then runs per hero over at
    most one row per calendar day.
    """
    daily = rate_means(filters.apply(wide).where(F.col("hero").isNotNull()),
                       ["hero", "snapshot_date"]).where(F.col("win_n") > 0)
    w = Window.partitionBy("hero").orderBy("snapshot_date")
    prev_day = F.lag("snapshot_date").over(w)
    prev = F.lag("mean_win").over(w)
    return daily.select("hero", "snapshot_date", "mean_win", prev_day.alias("previous_date"),
                        (F.col("mean_win") - prev).alias("change"))


def linear_forecast(trend: DataFrame, horizon: int = 7, min_points: int = 3) -> DataFrame:
    """Least-squares line per hero series (x = position), projected ``horizon`` days.

    x counts the series' points in date order, so gaps are ignored; step h
    is dated h days after the hero's last point and is not clamped.
    """
    w = Window.partitionBy("hero").orderBy("snapshot_date")
    pts = trend.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    fit = pts.groupBy("hero").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("mean_win", "x").alias("slope"),
        F.regr_intercept("mean_win", "x").alias("intercept"),
        F.max("snapshot_date").alias("last"))
    fit = fit.where(F.col("n") >= min_points)
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        "hero", F.col("h").cast("int").alias("h"),
        F.date_add(F.col("last"), F.col("h")).alias("snapshot_date"),
        (F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("h"))).alias("forecast"),
        "slope", "intercept")


def split_date(rows: DataFrame, min_dates: int = 3) -> DataFrame:
    """One-row frame with the date at zero-based index floor(n/2) of the distinct dates.

    Empty when there are fewer than ``min_dates`` dates. The distinct dates
    are one row per day, so numbering them on one partition is bounded.
    """
    dates = rows.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    numbered = dates.withColumn("i", F.row_number().over(Window.orderBy("snapshot_date")) - 1)
    count = dates.agg(F.count(F.lit(1)).alias("n"))
    return (numbered.join(F.broadcast(count), how="inner")
            .where((F.col("n") >= min_dates) & (F.col("i") == F.floor(F.col("n") / 2)))
            .select(F.col("snapshot_date").alias("split")))


def half_period_change(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per hero: mean win of the later half minus the earlier half (split date is early)."""
    return period_change(stored(rate_means(filters.apply(wide), ["hero", "snapshot_date"])))


def period_change(cells: DataFrame) -> DataFrame:
    """``half_period_change`` from cells that have at least hero and day."""
    j = cells.join(F.broadcast(split_date(cells)), how="inner")
    early, late = F.col("snapshot_date") <= F.col("split"), F.col("snapshot_date") > F.col("split")
    g = j.groupBy("hero").agg(*[F.sum(F.when(side, F.col(part)).otherwise(0)).alias(name + part[3:])
                                for name, side in (("e", early), ("l", late)) for part in ("win_s", "win_n")])
    g = g.where((F.col("e_n") > 0) & (F.col("l_n") > 0) & F.col("hero").isNotNull())
    e, l_ = ratio_mean("e_s", "e_n"), ratio_mean("l_s", "l_n")
    exact_change = (F.col("l_s") / F.col("l_n") - F.col("e_s") / F.col("e_n")) / 100.0
    return g.select("hero", e.alias("early_mean"), l_.alias("late_mean"), exact_change.alias("change"))


def risers_and_fallers(change: DataFrame, n: int = 5) -> DataFrame:
    """The n largest and the n smallest changes; no sign filter, lists may overlap."""
    rising = top_k(change, [F.col("change").desc_nulls_last(), "hero"], n, rank=None)
    falling = top_k(change, [F.col("change").asc_nulls_last(), "hero"], n, rank=None)
    return (rising.select(F.lit("rising").alias("direction"), "hero", "change")
            .unionByName(falling.select(F.lit("falling").alias("direction"), "hero", "change")))


def hero_report_card(wide: DataFrame, filters: Filters = NO_FILTERS, first: str = "PC",
                     second: str = "Console") -> DataFrame:
    """One row per hero: means, latest-day rank, platform gap, spread, change and quadrant.

    One scan aggregates to (hero, role, platform, day) cells; every figure comes from them.
    """
    rows = filters.apply(wide).where(F.col("hero").isNotNull())
    square = hundredths("win_rate").cast("decimal(38,0)") * hundredths("win_rate")
    cells = stored(rows.groupBy("hero", "role", "platform", "snapshot_date").agg(
        *mean_parts("win_rate", "win"), *mean_parts("pick_rate", "pick"), F.count(F.lit(1)).alias("rows"),
        F.sum(square.cast("decimal(20,0)")).alias("squares")))

    def mean_on(platform: str) -> Column:
        there = F.col("platform") == F.lit(platform)
        return ratio_mean(F.sum(F.when(there, F.col("win_s"))), F.sum(F.when(there, F.col("win_n"))))

    s, n = F.sum("win_s"), F.sum("win_n")
    spread = (n.cast("decimal(38,0)") * F.sum("squares") - s.cast("decimal(38,0)") * s).cast("double")
    base = cells.groupBy("hero").agg(
        ratio_mean(s, n).alias("mean_win"), ratio_mean(F.sum("pick_s"), F.sum("pick_n")).alias("mean_pick"),
        (mean_on(first) - mean_on(second)).alias("gap"),
        F.when(n >= 2, F.sqrt(spread / n / (n - 1)) / 100).alias("stddev"))
    ranks = rank_latest_day(cells).groupBy("hero").agg(F.min("rank").alias("latest_rank"))
    means = roll_up(cells.where(F.col("role").isNotNull()), ["hero", "role"])
    quad = place_in_quadrants(means).groupBy("hero").agg(F.min("quadrant").alias("quadrant"))
    return (base.join(ranks, "hero", "left").join(period_change(cells).select("hero", "change"), "hero", "left")
            .join(quad, "hero", "left")
            .select("hero", "mean_win", "mean_pick", F.col("latest_rank").cast("int"), "gap",
                    "stddev", "change", "quadrant"))
