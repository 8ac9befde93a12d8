"""Fan-out of observations to warehouse cells, lookups with defaults,
baseline filling, adjustment rules, name matching and the per-day cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.text import match_key, slugify

# The request's queue code for each game mode of the context dimension.
MODE_QUEUE = {"Quick Play": 0, "Competitive": 1}

CELL_COLUMNS = ["hero", "platform", "game_mode", "tier", "map_name", "region"]


def mode_queue_table(spark: SparkSession, mode_queue: dict[str, int] = MODE_QUEUE) -> DataFrame:
    return spark.createDataFrame(list(mode_queue.items()), "game_mode string, queue int")


def roster_slugs(roster: DataFrame) -> DataFrame:
    return roster.select("ordinal", "hero", "role", slugify(F.col("hero")).alias("slug"))


def observation_cells(obs: DataFrame, roster: DataFrame, dim_context: DataFrame,
                      dim_scenario: DataFrame, mode_queue: DataFrame) -> DataFrame:
    """Warehouse cells that receive an observation.

    A cell (roster hero, context, scenario) takes the observation with the
    hero's slug, the context's platform, tier and mode queue, and the
    scenario's region; every map of a region gets the same value. Written as
    equi-joins from the observations outward, so only matched cells are ever
    produced; the grid is never materialised.
    """
    ctx = dim_context.join(F.broadcast(mode_queue), "game_mode").select(
        "context_id", "platform", "game_mode", "tier", "queue")
    return (obs.join(roster_slugs(roster).select("slug", "hero", "ordinal"), "slug")
            .join(ctx, ["platform", "tier", "queue"])
            .join(dim_scenario.select("scenario_id", "map_name", "region"), "region"))


def unmatched_slugs(cleaned: DataFrame, roster: DataFrame) -> DataFrame:
    """Cleaned slugs matching no roster slug exactly, with counts and date span."""
    return (cleaned.join(roster_slugs(roster).select("slug"), "slug", "left_anti")
            .groupBy("slug").agg(F.count(F.lit(1)).alias("rows"),
                                 F.min("snapshot_date").alias("first_date"),
                                 F.max("snapshot_date").alias("last_date")))


def hero_slug_resolution(cleaned: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct cleaned slug resolved via the computed slug, else an alias, else none."""
    per_slug = cleaned.groupBy("slug").agg(F.count(F.lit(1)).alias("rows"))
    direct = roster_slugs(roster).groupBy("slug").agg(F.min_by("hero", "ordinal").alias("direct"))
    via_alias = (aliases.join(roster_slugs(roster).select(F.col("slug").alias("target"), "hero",
                                                          "ordinal"),
                              aliases["slug"] == F.col("target"))
                 .groupBy(F.col("alias").alias("slug"))
                 .agg(F.min_by("hero", "ordinal").alias("aliased")))
    j = per_slug.join(direct, "slug", "left").join(via_alias, "slug", "left")
    return j.select(
        "slug", F.coalesce("direct", "aliased").alias("hero"),
        F.when(F.col("direct").isNotNull(), "slug").when(F.col("aliased").isNotNull(), "alias")
        .otherwise("none").alias("via"), "rows")


def context_grid(dim_context: DataFrame, dim_scenario: DataFrame, roster: DataFrame) -> DataFrame:
    """The full product of the dimension value lists.

    Each side is a list of distinct dimension values (a few to a few dozen),
    so the product's size is fixed by the dimensions, not by the facts.
    """
    lists = [dim_context.select("platform").distinct(), dim_context.select("game_mode").distinct(),
             dim_context.select("tier").distinct(), dim_scenario.select("region").distinct(),
             dim_scenario.select("map_name").distinct(), roster.select("hero").distinct()]
    grid = lists[-1]
    for part in lists[:-1]:
        grid = grid.crossJoin(part)
    return grid.select("hero", "platform", "game_mode", "tier", "region", "map_name")


def fill_from_baseline(obs_day: DataFrame, roster: DataFrame, baselines: DataFrame,
                       dim_context: DataFrame, dim_scenario: DataFrame, mode_queue: DataFrame,
                       offset: float = 1.5, plus_platform: str = "PC") -> DataFrame:
    """Complete a day's grid: observed cells as they are, the rest from the baseline.

    A filled cell gets the hero's baseline win plus ``offset`` on
    ``plus_platform`` and minus it elsewhere, the baseline pick, and
    ``is_imputed``; heroes without a baseline keep only observed cells. No
    observation matches a game mode without a queue, so its cells are filled.
    """
    ctx = dim_context.join(F.broadcast(mode_queue), "game_mode", "left")
    grid = (roster.select("hero", slugify(F.col("hero")).alias("slug"))
            .crossJoin(ctx.select("context_id", "platform", "game_mode", "tier", "queue"))
            .crossJoin(dim_scenario.select("scenario_id", "map_name", "region")))
    obs = obs_day.select("slug", "platform", "region", "tier", "queue", F.lit(True).alias("_hit"),
                         F.col("win_rate").alias("obs_win"), F.col("pick_rate").alias("obs_pick"))
    base = baselines.select("hero", F.col("win_rate").alias("b_win"), F.col("pick_rate").alias("b_pick"))
    j = (grid.join(obs, ["slug", "platform", "region", "tier", "queue"], "left")
         .join(base, "hero", "left"))
    matched = F.col("_hit").isNotNull()
    j = j.where(matched | F.col("b_win").isNotNull())
    sign = F.when(F.col("platform") == F.lit(plus_platform), F.lit(1)).otherwise(F.lit(-1))
    filled_win = (F.col("b_win") + sign * F.lit(offset)).cast("decimal(5,2)")
    return j.select(*CELL_COLUMNS,
                    F.when(matched, F.col("obs_win")).otherwise(filled_win).alias("win_rate"),
                    F.when(matched, F.col("obs_pick")).otherwise(F.col("b_pick"))
                    .cast("decimal(5,2)").alias("pick_rate"),
                    (~matched).alias("is_imputed"))


RULE_KEYS = ["hero", "platform", "region", "map_name", "game_mode", "snapshot_date"]


def rule_patterns(rules: DataFrame) -> list[tuple[str, ...]]:
    """The distinct sets of key columns that rules set (at most 2^6, in practice one per layer)."""
    flags = F.array(*[F.when(F.col(k).isNotNull(), F.lit(k)) for k in RULE_KEYS])
    rows = rules.select(F.array_compact(flags).alias("p")).distinct().collect()
    return sorted(tuple(r["p"]) for r in rows)


def apply_rules(cells: DataFrame, rules: DataFrame, patterns: list[tuple[str, ...]]) -> DataFrame:
    """Add ``win_add``, ``pick_add`` and ``matched_rules`` from every matching rule.

    Rules are first reduced to one row per (pattern, key values), so each
    join has unique keys and cannot multiply cells; each pattern's rule set
    is a reference table joined by equality on exactly its set columns.
    """
    out = cells.withColumn("win_add", F.lit(0).cast("decimal(10,1)")) \
               .withColumn("pick_add", F.lit(0).cast("decimal(10,1)")) \
               .withColumn("matched_rules", F.lit(0))
    for i, pat in enumerate(patterns):
        sel = None
        for k in RULE_KEYS:
            c = F.col(k).isNotNull() if k in pat else F.col(k).isNull()
            sel = c if sel is None else sel & c
        part = (rules.where(sel).groupBy(*pat).agg(
            F.sum("win_delta").alias(f"_w{i}"), F.sum("pick_delta").alias(f"_p{i}"),
            F.count(F.lit(1)).alias(f"_n{i}")))
        if not pat:
            out = out.join(F.broadcast(part), how="left")
        else:
            out = out.join(part, list(pat), "left")
        out = (out.withColumn("win_add", F.col("win_add") + F.coalesce(F.col(f"_w{i}"), F.lit(0)))
               .withColumn("pick_add", F.col("pick_add") + F.coalesce(F.col(f"_p{i}"), F.lit(0)))
               .withColumn("matched_rules",
                           F.col("matched_rules") + F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("int"))
               .drop(f"_w{i}", f"_p{i}", f"_n{i}"))
    return out


def rated_cells(cells: DataFrame, baselines: DataFrame, rules: DataFrame,
                patterns: list[tuple[str, ...]], default_win: float = 50.0,
                default_pick: float = 5.0, win_bounds=(30.0, 70.0),
                pick_bounds=(0.5, 40.0)) -> DataFrame:
    """Baseline plus matching deltas, clamped, rounded half up to one decimal."""
    base = baselines.select("hero", F.col("win_rate").alias("b_win"), F.col("pick_rate").alias("b_pick"))
    j = apply_rules(cells.join(base, "hero", "left"), rules, patterns)
    win = F.coalesce(F.col("b_win"), F.lit(default_win).cast("decimal(5,2)")) + F.col("win_add")
    pick = F.coalesce(F.col("b_pick"), F.lit(default_pick).cast("decimal(5,2)")) + F.col("pick_add")
    lo_w, hi_w = (F.lit(v).cast("decimal(5,2)") for v in win_bounds)
    lo_p, hi_p = (F.lit(v).cast("decimal(5,2)") for v in pick_bounds)
    return (j.withColumn("win_rate", F.round(F.least(hi_w, F.greatest(lo_w, win)), 1)
                         .cast("decimal(5,2)"))
            .withColumn("pick_rate", F.round(F.least(hi_p, F.greatest(lo_p, pick)), 1)
                        .cast("decimal(5,2)"))
            .drop("b_win", "b_pick", "win_add", "pick_add"))


def fuzzy_hero_lookup(dim_hero: DataFrame, roster: DataFrame) -> DataFrame:
    """Match dimension names to the roster by accent-free key, then containment.

    Exact keys are an equi-join. Only the names left unmatched go to the
    containment test, a join of those few names against the roster list,
    both dimension-sized. An empty key matches nothing.
    """
    names = dim_hero.select("hero_id", "hero", match_key(F.col("hero")).alias("k"))
    entries = roster.select(F.col("hero").alias("roster_hero"), "ordinal",
                            match_key(F.col("hero")).alias("rk")).where(F.col("rk") != "")
    exact = (names.where(F.col("k") != "").join(entries, F.col("k") == F.col("rk"))
             .groupBy("hero_id").agg(F.min_by(F.struct("roster_hero", "ordinal"), "ordinal").alias("m")))
    misses = names.where(F.col("k") != "").join(exact, "hero_id", "left_anti")
    contains = (misses.join(entries, F.col("k").contains(F.col("rk"))
                            | F.col("rk").contains(F.col("k")))
                .groupBy("hero_id").agg(F.min_by(F.struct("roster_hero", "ordinal"), "ordinal")
                                        .alias("c")))
    j = names.join(exact, "hero_id", "left").join(contains, "hero_id", "left")
    return j.select(
        "hero_id", "hero",
        F.coalesce(F.col("m.roster_hero"), F.col("c.roster_hero")).alias("roster_hero"),
        F.coalesce(F.col("m.ordinal"), F.col("c.ordinal")).cast("int").alias("ordinal"),
        F.when(F.col("m").isNotNull(), "exact").when(F.col("c").isNotNull(), "contains")
        .otherwise("default").alias("method"))


def cap_rows_per_day(wide: DataFrame, roster: DataFrame, cap: int = 1000) -> DataFrame:
    """Per day, whole (context, scenario) pairs in a date-seeded order, heroes in roster order.

    Pairs are first counted (one row per day and pair), their running total
    decides which are taken whole, and at most one pair per day is cut to a
    prefix. The only row-level window is inside a single pair, whose size is
    bounded by the roster.
    """
    ords = roster.select("hero", "ordinal")
    rows = wide.select("snapshot_date", "hero_id", "context_id", "scenario_id", "time_id", "hero") \
        .join(ords, "hero", "left")
    shuffle_key = F.md5(F.concat_ws("|", F.col("snapshot_date").cast("string"),
                                    F.col("context_id").cast("string"),
                                    F.col("scenario_id").cast("string")))
    pairs = (rows.groupBy("snapshot_date", "context_id", "scenario_id").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("k", shuffle_key))
    w = (Window.partitionBy("snapshot_date").orderBy("k", "context_id", "scenario_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pairs = (pairs.withColumn("upto", F.sum("n").over(w))
             .withColumn("before", F.col("upto") - F.col("n"))
             .where(F.col("before") < F.lit(cap))
             .withColumn("take", F.least(F.col("n"), F.lit(cap) - F.col("before"))))
    taken = rows.join(pairs.select("snapshot_date", "context_id", "scenario_id", "take", "n"),
                      ["snapshot_date", "context_id", "scenario_id"])
    inner = Window.partitionBy("snapshot_date", "context_id", "scenario_id").orderBy(
        F.col("ordinal").asc_nulls_last(), "hero", "hero_id", "time_id")
    kept = taken.where(F.col("take") == F.col("n")).unionByName(
        taken.where(F.col("take") < F.col("n"))
        .withColumn("_r", F.row_number().over(inner)).where(F.col("_r") <= F.col("take")).drop("_r"))
    return kept.select("snapshot_date", "hero_id", "context_id", "scenario_id", "time_id")

