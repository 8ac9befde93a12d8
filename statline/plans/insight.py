"""Questions that go beyond one day's ranking: what changed, how sure that is, and what comes next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators import change_points as CP
from statline.operators import day_summaries as DS
from statline.operators import difficulty as DI
from statline.operators.cube import leader_cube
from statline.operators.drift import delivery_drift as drifted_deliveries
from statline.operators.effects import patch_effects
from statline.operators.enrich import unmatched_slugs
from statline.operators.pareto import undominated_heroes as unbeaten
from statline.operators.seasonal import seasonal_forecast as forecast_week
from statline.operators.shrinkage import shrunk_ranking as rank_shrunk
from statline.operators.slug_repair import repair_slugs
from statline.plans.ingest import BUSINESS_ZONE, cleaned
from statline.plans.warehouse import wide_rows
from statline.session import scratch_root
from statline.sources.sinks import overwrite_fact_partitions, write_table
from statline.sources.tables import Tables, table_path


def balance_change_points(spark: SparkSession, root: str, strictness: float = 3.0) -> DataFrame:
    """Periods of steady win level per hero; a new period is a change that a patch list may not mention."""
    return CP.change_points(wide_rows(spark, root), strictness)


def difficulty_in_force(spark: SparkSession, root: str, zone: str = BUSINESS_ZONE, out: str | None = None) -> DataFrame:
    """Every wide row with the difficulty valid on its day; writes the periods as ``difficulty_periods``."""
    t = Tables(spark, root)
    periods = write_table(DI.difficulty_periods(t.roster_pages, zone), out or scratch_root(spark, "difficulty"), "difficulty_periods")
    return DI.difficulty_in_force(wide_rows(spark, root), t.dim_hero, t.dim_time, periods)


def refresh_day_summaries(spark: SparkSession, root: str, out: str, days: list[date] | None = None) -> None:
    """Store the summaries of the given days, by default of all; those of other days stay as they are."""
    rows = wide_rows(spark, root)
    rows = rows if days is None else rows.where(F.col("snapshot_date").isin(days))
    overwrite_fact_partitions(DS.summarise_days(rows), out, "day_summaries")


def period_quantiles(spark: SparkSession, root: str, ranges: list[tuple[date, date]] | None = None, out: str | None = None) -> DataFrame:
    """Quartiles and number of heroes per role for any periods, by default all calendar months and years.

    ``out`` holds stored summaries (see ``refresh_day_summaries``); without it they are made first.
    """
    if out is None:
        out = scratch_root(spark, "summaries")
        refresh_day_summaries(spark, root, out)
    summaries = spark.read.parquet(table_path(out, "day_summaries"))
    return DS.period_quantiles(summaries, DS.calendar_periods(summaries) if ranges is None else DS.listed_periods(summaries, ranges))


def patch_effect_interval(spark: SparkSession, root: str, min_days: int = 5) -> DataFrame:
    """Change of each hero's win rate at each patch, with an interval that tells it from daily variation."""
    return patch_effects(wide_rows(spark, root), Tables(spark, root).patches, min_days)


def shrunk_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Heroes by win rate, where a few extreme rows don't lift a hero to the top."""
    return rank_shrunk(wide_rows(spark, root))


def undominated_heroes(spark: SparkSession, root: str) -> DataFrame:
    """Heroes worth choosing per platform, region and tier."""
    return unbeaten(wide_rows(spark, root))


def seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every hero's win rate in the week after its last day."""
    return forecast_week(wide_rows(spark, root))


def delivery_drift(spark: SparkSession, root: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Landing dates whose rates are distributed unlike all earlier ones."""
    return drifted_deliveries(Tables(spark, root).raw_observations, zone)


def slug_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The likeliest hero for each slug that matches none; writes clear proposals as ``slug_aliases`` for ``hero_slug_resolution``."""
    roster = Tables(spark, root).roster
    found = write_table(repair_slugs(unmatched_slugs(cleaned(spark, root), roster), roster), out := out or scratch_root(spark, "slugs"), "slug_repair")
    write_table(found.where("candidates = 1").select(F.col("slug").alias("alias"), F.col("hero_slug").alias("slug")), out, "slug_aliases")
    return found.drop("hero_slug")


def meta_leader_cube(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The leading hero for every combination of filters; stored as ``leader_cube``, so dashboards look it up."""
    return write_table(leader_cube(wide_rows(spark, root)), out or scratch_root(spark, "cube"), "leader_cube")
