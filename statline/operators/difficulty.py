"""The difficulty that a hero had on a day, from the gallery pages that landed until then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.calendar import business_date
from statline.functions.text import DIFFICULTY_DEFAULT, slugify
from statline.sources.pages import page_difficulties


def difficulty_periods(pages: DataFrame, zone: str) -> DataFrame:
    """Per slug, each difficulty read and the days on which it was valid.

    A value holds from its page's date (``valid_from``) to the day before the next page that lists the slug
    (``valid_to``, null for the last one). Of several pages on one day the last one counts.
    """
    read = page_difficulties(pages).withColumn("valid_from", business_date(F.col("fetched_at"), zone))
    daily = read.groupBy("slug", "valid_from").agg(F.max_by("difficulty", F.struct("fetched_at", "page_id")).alias("difficulty"))
    following = F.lead("valid_from").over(Window.partitionBy("slug").orderBy("valid_from"))
    return daily.select("slug", "difficulty", "valid_from", F.date_sub(following, 1).alias("valid_to"))


def difficulty_in_force(wide: DataFrame, dim_hero: DataFrame, dim_time: DataFrame, periods: DataFrame) -> DataFrame:
    """Every wide row with its hero's difficulty on its day and the date of the page it was read from.

    Periods are spelled out as one row per hero and calendar day, which is small, so the facts are joined on
    equal ids and days. Before the first page that lists a hero, its difficulty is the default.
    """
    last = dim_time.agg(F.max("snapshot_date").alias("last"))
    days = F.sequence("valid_from", F.least(F.coalesce("valid_to", "last"), "last"))
    valid = (periods.join(F.broadcast(last)).where("valid_from <= last")
             .select("slug", "difficulty", F.col("valid_from").alias("read_on"), F.explode(days).alias("snapshot_date")))
    heroes = dim_hero.select("hero_id", slugify(F.col("hero")).alias("slug")).distinct()
    return wide.join(heroes.join(valid, "slug").drop("slug"), ["hero_id", "snapshot_date"], "left").select(
        "hero_id", "context_id", "scenario_id", "time_id", "hero", "snapshot_date",
        F.coalesce("difficulty", F.lit(DIFFICULTY_DEFAULT)).alias("difficulty"), "read_on", "win_rate", "pick_rate")
