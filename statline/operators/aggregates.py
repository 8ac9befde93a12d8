"""Dashboard aggregates over (filtered) wide rows.

Each function takes wide rows and optional ``Filters`` and returns one small
DataFrame. Groupings aggregate partially before the shuffle; rankings and
matrices work only on the aggregated frames, whose size is bounded by the
number of heroes, maps, roles or days, never by the number of fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.calendar import period_label
from statline.functions.numeric import (coerce_rate, mean_parts, ratio_mean, rescale_clamp,
                                        rounded_mean)
from statline.functions.text import count_label, percent_label, upper_label
from statline.operators.filters import NO_FILTERS, Filters, latest_day
from statline.operators.ranking import (attach_scalar, rank_all, rate_means, roll_up, top_k,
                                        top_k_per_group, with_rounded)
from statline.session import stored


def _by_mean(metric: str = "win") -> list:
    """Order by a mean descending (nulls last), ties by hero."""
    return [F.col(f"mean_{metric}").desc_nulls_last(), "hero"]


def _roles_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("role").isNotNull())


def _best_hero(per_hero: DataFrame, alias: str) -> DataFrame:
    """One-row frame: the hero with the highest mean win (ties to the smaller name)."""
    order_key = F.struct(F.coalesce(-F.col("mean_win"), F.lit(float("inf"))), F.col("hero"))
    best = per_hero.where(F.col("hero").isNotNull()).agg(
        F.min_by(F.struct("hero", "mean_win"), order_key).alias("b"))
    return best.select(F.when(F.col("b.mean_win").isNotNull(), F.col("b.hero")).alias(alias))


def kpi_summary(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Row count, distinct heroes and days, mean rates, top hero overall and on the last day.

    One scan pre-aggregates to (hero, day) cells, which are kept; every figure
    is derived from that small frame.
    """
    cells = stored(rate_means(filters.apply(wide), ["hero", "snapshot_date"]))
    per_hero = (cells.groupBy("hero").agg(F.sum("win_s").alias("s"), F.sum("win_n").alias("n"))
                .withColumn("mean_win", ratio_mean("s", "n")))
    last = cells.agg(F.max("snapshot_date").alias("snapshot_date"))
    per_hero_last = (cells.join(F.broadcast(last), "snapshot_date", "left_semi")
                     .groupBy("hero").agg(F.sum("win_s").alias("s"), F.sum("win_n").alias("n"))
                     .withColumn("mean_win", ratio_mean("s", "n")))
    totals = cells.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count_distinct("hero").cast("long").alias("heroes"),
        F.count_distinct("snapshot_date").cast("long").alias("days"),
        ratio_mean(F.sum("win_s"), F.sum("win_n")).alias("mean_win"),
        ratio_mean(F.sum("pick_s"), F.sum("pick_n")).alias("mean_pick"))
    out = attach_scalar(attach_scalar(totals, _best_hero(per_hero, "top_hero")),
                        _best_hero(per_hero_last, "top_hero_latest"))
    return out.select("rows", "heroes", "days", "mean_win", "mean_pick", "top_hero",
                      "top_hero_latest")


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """The headline figures as report text."""
    return kpis.select(
        count_label(F.col("rows")).alias("rows_label"),
        percent_label(F.col("mean_win")).alias("mean_win_label"),
        percent_label(F.col("mean_pick")).alias("mean_pick_label"),
        upper_label(F.col("top_hero")).alias("top_hero_label"))


FILTER_DIMENSIONS = ["hero", "role", "platform", "region", "map_name", "game_mode"]


def distinct_values(wide: DataFrame) -> DataFrame:
    """(dimension, value) for every distinct non-null value, plus the date bounds."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                      for d in FILTER_DIMENSIONS])
    values = (wide.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct())
    bounds = wide.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    dates = bounds.select(F.inline(F.array(
        F.struct(F.lit("snapshot_date").alias("dimension"), F.col("lo").cast("string").alias("value")),
        F.struct(F.lit("snapshot_date").alias("dimension"), F.col("hi").cast("string").alias("value")),
    ))).where(F.col("value").isNotNull()).distinct()
    return values.unionByName(dates)


def mean_by_dimension(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Mean win and row count by platform, by region and by weekend flag, in one scan."""
    rows = filters.apply(wide)
    weekend = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    pairs = F.array(
        F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("value"),
                 F.col("win_rate").alias("w")),
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value"),
                 F.col("win_rate").alias("w")),
        F.struct(F.lit("weekend").alias("dimension"), weekend.alias("value"),
                 F.col("win_rate").alias("w")))
    g = (rows.select(F.inline(pairs)).where(F.col("value").isNotNull())
         .groupBy("dimension", "value").agg(*mean_parts("w", "win"), F.count(F.lit(1)).alias("rows")))
    return g.select("dimension", "value", ratio_mean("win_s", "win_n").alias("mean_win"), "rows")


def role_mean_share(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Mean win per role (two decimals) and its share of the sum of the role means."""
    per_role = with_rounded(rate_means(_roles_only(filters.apply(wide)), ["role"]), 2, ["win"])
    total = per_role.agg(F.sum("mean_win").alias("total"))
    return (attach_scalar(per_role, total)
            .select("role", "mean_win", F.try_divide("mean_win", "total").alias("share")))


def role_counts(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Rows per role and their share of all rows with a role."""
    per_role = _roles_only(filters.apply(wide)).groupBy("role").agg(F.count(F.lit(1)).alias("rows"))
    total = per_role.agg(F.sum("rows").alias("total"))
    return (attach_scalar(per_role, total)
            .select("role", "rows", (F.col("rows") / F.col("total")).alias("share")))


def mode_role_rollup(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Row counts by (mode, role) with a subtotal per mode (level 1) and a total (level 2)."""
    g = filters.apply(wide).rollup("game_mode", "role").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.grouping("game_mode") + F.grouping("role")).cast("int").alias("level"))
    detail_with_role = (F.col("level") > 0) | F.col("role").isNotNull()
    return g.where(detail_with_role).select("game_mode", "role", "level", "rows")


def role_profile(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per role: mean win, and mean pick times five."""
    per_role = rate_means(_roles_only(filters.apply(wide)), ["role"])
    return per_role.select("role", "mean_win", (F.col("mean_pick") * 5).alias("pick_score"))


def hero_means(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Mean win and pick per (hero, role), with the row count."""
    return (rate_means(_roles_only(filters.apply(wide)), ["hero", "role"])
            .select("hero", "role", "mean_win", "mean_pick", "rows"))


def tier_means(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Mean win and pick per (tier, role) and the spread of hero means within it.

    Compares skill tiers: ``hero_spread`` is the gap between the best and the
    worst hero mean of the tier and role, a simple balance indicator.

    One pass aggregates (tier, role, hero) cells; the tier and role figures
    are rolled up from their exact parts, so the wide rows are read once.
    """
    rows = _roles_only(filters.apply(wide)).where(F.col("tier").isNotNull())
    per_hero = rate_means(rows, ["tier", "role", "hero"])
    g = per_hero.groupBy("tier", "role").agg(
        F.sum("win_s").alias("win_s"), F.sum("win_n").alias("win_n"),
        F.sum("pick_s").alias("pick_s"), F.sum("pick_n").alias("pick_n"),
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("heroes"),
        (F.max("mean_win") - F.min("mean_win")).alias("hero_spread"))
    return g.select("tier", "role", ratio_mean("win_s", "win_n").alias("mean_win"),
                    ratio_mean("pick_s", "pick_n").alias("mean_pick"), "rows", "heroes",
                    "hero_spread")


def hero_quadrants(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Each hero against the mean of hero means on win and pick.

    A mean equal to its threshold is not above it; both are compared to nine
    decimals, since sums of doubles differ in the last digits.
    """
    return place_in_quadrants(hero_means(wide, filters))


def place_in_quadrants(means: DataFrame) -> DataFrame:
    """``hero_quadrants`` from the means by hero and role."""
    means = stored(means)
    thresholds = means.agg(F.avg("mean_win").alias("win_threshold"),
                           F.avg("mean_pick").alias("pick_threshold"))
    j = attach_scalar(means, thresholds)
    hi_win = F.coalesce(F.round("mean_win", 9) > F.round("win_threshold", 9), F.lit(False))
    hi_pick = F.coalesce(F.round("mean_pick", 9) > F.round("pick_threshold", 9), F.lit(False))
    quadrant = (F.when(hi_win & hi_pick, "overpowered").when(hi_win, "niche_strong")
                .when(hi_pick, "popular_weak").otherwise("underpowered"))
    return j.select("hero", "role", "mean_win", "mean_pick", "win_threshold", "pick_threshold",
                    quadrant.alias("quadrant"))


def top_heroes_by(rows: DataFrame, n: int, metric: str = "win") -> DataFrame:
    """The n heroes with the highest mean of a rate (ties by hero); at most n rows."""
    return _top_of(rate_means(rows.where(F.col("hero").isNotNull()), ["hero"]), n, metric)


def _top_of(per_hero: DataFrame, n: int, metric: str = "win") -> DataFrame:
    return top_k(per_hero, _by_mean(metric), n, rank=None).select("hero")


def top_hero_cells(rows: DataFrame, n: int, by: str, metric: str = "win") -> DataFrame:
    """Means by hero and one more column, for the n heroes with the highest mean of a rate.

    The rows are read once: heroes are ranked by what their cells sum up to.
    """
    cells = stored(rate_means(rows.where(F.col("hero").isNotNull()), ["hero", by]))
    return _only_top(cells, _top_of(roll_up(cells, ["hero"]), n, metric))


def _only_top(rows: DataFrame, top: DataFrame) -> DataFrame:
    # ``top`` holds at most n heroes, so broadcasting it is bounded.
    return rows.join(F.broadcast(top), "hero", "left_semi")


def hero_map_matrix(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 15) -> DataFrame:
    """Mean win (one decimal) for the top n heroes on every map of the filtered rows.

    The matrix is the product of at most n heroes and the distinct maps (a
    dimension's worth), so both sides are bounded; empty cells are null.
    """
    cells = stored(rate_means(filters.apply(wide), ["hero", "map_name"]))
    top = _top_of(roll_up(cells.where(F.col("hero").isNotNull()), ["hero"]), n)
    maps = cells.select("map_name").where(F.col("map_name").isNotNull()).distinct()
    grid = F.broadcast(top).crossJoin(maps)
    return (grid.join(cells, ["hero", "map_name"], "left")
            .select("hero", "map_name", rounded_mean("win_s", "win_n", 1).alias("mean_win")))


def role_platform_matrix(wide: DataFrame, filters: Filters = NO_FILTERS, role: str = "tank",
                         first: str = "PC", second: str = "Console") -> DataFrame:
    """Per hero of one role: mean win on two platforms, two decimals."""
    rows = filters.without("platform", "role").apply(wide).where(F.col("role") == F.lit(role))
    on_first = F.when(F.col("platform") == F.lit(first), F.col("win_rate"))
    on_second = F.when(F.col("platform") == F.lit(second), F.col("win_rate"))
    g = rows.groupBy("hero").agg(*mean_parts(on_first, "a"), *mean_parts(on_second, "b"))
    return g.select("hero", rounded_mean("a_s", "a_n", 2).alias("win_pc"),
                    rounded_mean("b_s", "b_n", 2).alias("win_console"))


def weekend_split_top(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    """For the top n heroes: mean win on weekends and on weekdays."""
    rows = filters.apply(wide).withColumn("period", period_label(F.col("snapshot_date")))
    return top_hero_cells(rows, n, "period").select("hero", "period", "mean_win")


def platform_split_top(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 8) -> DataFrame:
    """For the top n heroes: mean win per platform (platform and map filters ignored)."""
    rows = filters.without("platform", "map_name").apply(wide)
    cells = top_hero_cells(rows, n, "platform").where(F.col("platform").isNotNull())
    return cells.select("hero", "platform", "mean_win")


def region_pick_split_top(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 8) -> DataFrame:
    """For the top n heroes by pick: mean pick per region (region and map filters ignored)."""
    rows = filters.without("region", "map_name").apply(wide)
    cells = top_hero_cells(rows, n, "region", "pick").where(F.col("region").isNotNull())
    return cells.select("hero", "region", "mean_pick")


def most_consistent(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    """The n (hero, role) groups with the smallest sample standard deviation of win."""
    g = (_roles_only(filters.apply(wide)).groupBy("hero", "role")
         .agg(F.stddev_samp(F.col("win_rate").cast("double")).alias("stddev"),
              *mean_parts("win_rate", "win")))
    g = g.where((F.col("win_n") >= 2) & F.col("stddev").isNotNull())
    g = g.withColumn("mean_win", ratio_mean("win_s", "win_n"))
    return top_k(g, ["stddev", "hero", "role"], n, rank=None).select("hero", "role", "stddev", "mean_win")


def box_stats(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per role: exact quartiles, whiskers at 1.5 IQR, outlier count, mean and spread.

    Rows are first counted by role and rate. Rates have at most 10,001 distinct
    values, so everything else works on a small frame and the rows are read once.
    """
    rows = (_roles_only(filters.apply(wide)).where(F.col("win_rate").isNotNull())
            .withColumn("w", F.col("win_rate").cast("double")))
    counts = stored(rows.groupBy("role", "w").agg(F.count(F.lit(1)).alias("n")))
    mean = F.sum(F.col("w") * F.col("n")) / F.sum("n")
    stats = counts.groupBy("role").agg(
        F.sum("n").alias("rows"),
        F.percentile("w", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("q"),
        mean.alias("mean"))
    spread = (counts.join(stats.select("role", "mean"), "role").groupBy("role")
              .agg(F.sqrt(F.sum(F.col("n") * F.pow(F.col("w") - F.col("mean"), 2)) / F.sum("n")).alias("stddev")))
    stats = stats.join(spread, "role").select(
        "role", "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "mean", "stddev")
    # A fence has at most five decimals; rounding leaves a rate that lies on it inside.
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fences = stats.select("role", F.round(F.col("q1") - reach, 6).alias("lo"),
                          F.round(F.col("q3") + reach, 6).alias("hi"))
    whiskers = (counts.join(fences, "role")
                .groupBy("role").agg(
                    F.min(F.when(F.col("w") >= F.col("lo"), F.col("w"))).alias("lower_whisker"),
                    F.max(F.when(F.col("w") <= F.col("hi"), F.col("w"))).alias("upper_whisker")))
    outside = (F.col("w") < F.col("lower_whisker")) | (F.col("w") > F.col("upper_whisker"))
    outliers = (counts.join(whiskers, "role")
                .groupBy("role").agg(F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outliers")))
    return (stats.join(whiskers, "role").join(outliers, "role")
            .select("role", "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    "outliers", "mean", "stddev"))


def approx_box_stats(wide: DataFrame, filters: Filters = NO_FILTERS,
                     accuracy: int = 10000) -> DataFrame:
    """Per role quartiles from a mergeable sketch (rank error at most 1/accuracy of n)."""
    rows = (_roles_only(filters.apply(wide)).where(F.col("win_rate").isNotNull())
            .withColumn("w", F.col("win_rate").cast("double")))
    g = rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("w", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.avg("w").alias("mean"), F.stddev_pop("w").alias("stddev"))
    return g.select("role", "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "mean", "stddev")


def win_histogram(wide: DataFrame, filters: Filters = NO_FILTERS, bins: int = 30) -> DataFrame:
    """Row counts in ``bins`` equal-width bins of win rate from minimum to maximum.

    Bin numbers come from integer hundredths, so a value on an edge always
    falls in the upper bin and the maximum goes to the last bin.
    """
    rows = filters.apply(wide).where(F.col("win_rate").isNotNull()).select(
        (F.col("win_rate") * 100).cast("long").alias("v"))
    rows = stored(rows.groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    bounds = rows.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    span = F.col("hi") - F.col("lo")
    binned = (rows.join(F.broadcast(bounds), how="inner")
              .select(F.when(span == 0, F.lit(1)).otherwise(
                  F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) * bins / span) + 1))
                  .cast("int").alias("bin"), "n")
              .groupBy("bin").agg(F.sum("n").alias("rows")))
    width = (span / 100.0) / F.lit(float(bins))
    all_bins = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        (F.col("lo") / 100.0).alias("lo_v"), width.alias("w"))
    return (all_bins.join(binned, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo_v") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
                    (F.col("lo_v") + F.col("bin") * F.col("w")).alias("bin_end"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def radar_scores(wide: DataFrame, hero1: str, hero2: str, filters: Filters = NO_FILTERS) -> DataFrame:
    """0-100 scores of two heroes: overall win, pick, and win in every region present.

    A hero without rows scores 0 on win and pick; a region where the hero has
    no mean scores 50. The product is at most two heroes by the regions of
    the filtered rows.
    """
    cells = stored(rate_means(filters.apply(wide), ["hero", "region"]))
    names = [hero1] if hero1 == hero2 else [hero1, hero2]
    heroes = (wide.sparkSession.createDataFrame([(h,) for h in names], "hero string"))
    picked = cells.where(F.col("hero").isin(names))
    overall = roll_up(picked, ["hero"])
    base = heroes.join(overall, "hero", "left")
    win = base.select("hero", F.lit("win").alias("axis"),
                      F.coalesce(rescale_clamp(F.col("mean_win"), 40.0, 20.0), F.lit(0.0)).alias("score"))
    pick = base.select("hero", F.lit("pick").alias("axis"),
                       F.coalesce(rescale_clamp(F.col("mean_pick"), 0.0, 25.0), F.lit(0.0)).alias("score"))
    regions = cells.select("region").where(F.col("region").isNotNull()).distinct()
    region_axes = (F.broadcast(heroes).crossJoin(regions)
                   .join(picked, ["hero", "region"], "left")
                   .select("hero", F.col("region").alias("axis"),
                           F.coalesce(rescale_clamp(F.col("mean_win"), 40.0, 20.0), F.lit(50.0))
                           .alias("score")))
    return win.unionByName(pick).unionByName(region_axes)


def zero_filled_means(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Per hero: means with missing rates as zero, and means skipping them.

    Zero-filled rates are summed as exact hundredths like the skipping means,
    so the two columns differ only by the missing values.
    """
    rows = filters.apply(wide)
    win0 = F.round(coerce_rate(F.col("win_rate")) * 100).cast("long")
    pick0 = F.round(coerce_rate(F.col("pick_rate")) * 100).cast("long")
    g = rows.groupBy("hero").agg(
        *mean_parts("win_rate", "win"), *mean_parts("pick_rate", "pick"),
        F.sum(win0).alias("w0"), F.sum(pick0).alias("p0"), F.count(F.lit(1)).alias("rows"))
    return g.select(
        "hero", "rows",
        (F.col("w0") / F.col("rows") / 100.0).alias("mean_win_zero"),
        (F.col("p0") / F.col("rows") / 100.0).alias("mean_pick_zero"),
        ratio_mean("win_s", "win_n").alias("mean_win_skip"),
        ratio_mean("pick_s", "pick_n").alias("mean_pick_skip"))


# ---- rankings over groups ------------------------------------------------------------------

def best_per_region(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    g = rate_means(filters.apply(wide).where(F.col("region").isNotNull()), ["region", "hero"])
    return top_k_per_group(g, ["region"], _by_mean(), 1).select("region", "hero", "mean_win")


def best_per_map(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    g = rate_means(_roles_only(filters.apply(wide)).where(F.col("map_name").isNotNull()),
                   ["map_name", "hero", "role"])
    best = top_k_per_group(g, ["map_name"], [*_by_mean(), "role"], 1)
    return best.select("map_name", "hero", "role", "mean_win").orderBy("map_name")


def top_per_region_for_role(wide: DataFrame, filters: Filters = NO_FILTERS, role: str = "support",
                            n: int = 3) -> DataFrame:
    rows = (filters.without("region", "role").apply(wide)
            .where((F.col("role") == F.lit(role)) & F.col("region").isNotNull()))
    g = rate_means(rows, ["region", "hero"])
    return top_k_per_group(g, ["region"], _by_mean(), n).select("region", "rank", "hero", "mean_win")


def latest_day_leaderboard(wide: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Every hero of the latest filtered day, ranked by mean win."""
    return rank_latest_day(stored(rate_means(filters.apply(wide), ["snapshot_date", "hero", "role"])))


def rank_latest_day(cells: DataFrame) -> DataFrame:
    """``latest_day_leaderboard`` from cells that have at least hero, role and day."""
    g = roll_up(_roles_only(latest_day(cells)), ["snapshot_date", "hero", "role"])
    return rank_all(g, [*_by_mean(), "role"]).select(
        "snapshot_date", "rank", "hero", "role", "mean_win", "mean_pick")


def top_heroes(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    g = rate_means(_roles_only(filters.apply(wide)), ["hero", "role"])
    return top_k(g, [*_by_mean(), "role"], n).select("rank", "hero", "role", "mean_win", "mean_pick")


def top_maps(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    g = rate_means(filters.without("map_name").apply(wide).where(F.col("map_name").isNotNull()),
                   ["map_name"])
    return top_k(g, [F.col("mean_win").desc_nulls_last(), "map_name"], n).select(
        "rank", "map_name", "mean_win")


def detail_ranking(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 20) -> DataFrame:
    """Top n (hero, role, platform, region) groups by mean win rounded before ranking."""
    rows = filters.apply(wide).where(F.col("role").isNotNull() & F.col("platform").isNotNull()
                                     & F.col("region").isNotNull())
    g = with_rounded(rate_means(rows, ["hero", "role", "platform", "region"]), 2)
    return top_k(g, [*_by_mean(), "role", "platform", "region"], n).select(
        "rank", "hero", "role", "platform", "region", "mean_win", "mean_pick")


def hero_table(wide: DataFrame, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    """Top n (hero, role) by unrounded mean win, then shown with one decimal."""
    g = rate_means(_roles_only(filters.apply(wide)), ["hero", "role"])
    top = top_k(g, [*_by_mean(), "role"], n)
    return with_rounded(top, 1).select("rank", "hero", "role", "mean_win", "mean_pick")


def preview_page(wide: DataFrame, offset: int = 0, size: int = 100, threshold: float = 52.0) -> DataFrame:
    """Rows offset+1..offset+size of the wide rows in a total order, with a strong-win flag.

    Each partition keeps only offset+size candidates before the final merge.
    """
    order = ["snapshot_date", "hero", "platform", "game_mode", "tier", "region", "map_name",
             "hero_id", "context_id", "scenario_id", "time_id"]
    cols = [F.col(c).asc_nulls_first() for c in order]
    page = wide.orderBy(*cols).limit(offset + size).offset(offset) if offset else \
        wide.orderBy(*cols).limit(size)
    numbered = rank_all(page, cols, "n")
    return numbered.select(
        (F.col("n") + F.lit(offset)).cast("long").alias("position"),
        "snapshot_date", "hero", "platform", "game_mode", "tier", "region", "map_name",
        "win_rate", "pick_rate", (F.col("win_rate") > F.lit(threshold)).alias("strong"))


def competitive_tier_ranking(wide: DataFrame, filters: Filters = Filters(game_mode="Competitive")) -> DataFrame:
    """Heroes ranked by mean win within each single tier, within their role there, and over all tiers.

    A tier in ``filters`` only chooses the rows returned, after ranking; rows of tier All never count.
    """
    rows = filters.without("tier").apply(wide).where((F.col("tier") != "All") & F.col("hero").isNotNull())
    roles = rate_means(rows, ["tier", "hero", "role"])
    cells = roll_up(roles, ["tier", "hero"]).where("win_n > 0")
    roles = roles.groupBy("tier", "hero").agg(F.min("role").alias("role"))
    hero = Window.partitionBy("hero")
    ranked = cells.join(roles, ["tier", "hero"]).withColumn(
        "overall", ratio_mean(F.sum("win_s").over(hero), F.sum("win_n").over(hero)))

    def place(*group: str) -> Column:
        return F.row_number().over(Window.partitionBy(*group).orderBy(*_by_mean()))

    # At most one row per hero and tier, so one ordered window over all of them is bounded.
    overall = F.dense_rank().over(Window.orderBy(F.col("overall").desc(), "hero"))
    ranked = ranked.select("tier", "hero", "role", "mean_win", "mean_pick", place("tier").alias("tier_rank"),
                           F.when(F.col("role").isNotNull(), place("tier", "role")).alias("role_rank"),
                           overall.alias("overall_rank"))
    return Filters(tier=filters.tier).apply(ranked)


def overview_page(combined: DataFrame, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    """Headline figures, the top n heroes by hero alone, and rows per role, in one table.

    ``combined`` holds rate and combat rows together. One scan aggregates to (hero, role, day)
    cells, and all panels come from them.
    """
    rows = filters.apply(combined).withColumns({r: F.col(r).cast("decimal(5,2)") for r in ("win_rate", "pick_rate")})
    cells = stored(rate_means(rows, ["hero", "role", "snapshot_date"]))
    totals = cells.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("double").alias("samples"),
                       F.count_distinct("snapshot_date").cast("double").alias("days"),
                       ratio_mean(F.sum("win_s"), F.sum("win_n")).alias("mean_win"),
                       ratio_mean(F.sum("pick_s"), F.sum("pick_n")).alias("mean_pick"))
    items = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in totals.columns])
    no_rank = F.lit(None).cast("int").alias("rank")
    kpis = totals.select(F.inline(items)).select(F.lit("kpi").alias("panel"), "item", "value", no_rank)
    heroes = roll_up(cells, ["hero"]).where("win_n > 0 and hero is not null")
    top = top_k(heroes, _by_mean(), n).select(F.lit("top_heroes").alias("panel"), F.col("hero").alias("item"),
                                              F.col("mean_win").alias("value"), "rank")
    roles = _roles_only(cells).groupBy("role").agg(F.sum("rows").cast("double").alias("value"))
    return kpis.unionByName(top).unionByName(roles.select(F.lit("roles").alias("panel"), F.col("role").alias("item"),
                                                          "value", no_rank))
