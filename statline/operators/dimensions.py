"""Dimension maintenance with stable surrogate ids.

Existing ids never change. Unseen natural keys get ids above the current
maximum, numbered in a stated order; the numbering window runs over the new
keys only, which are at most a dimension's worth of rows. Key equality is
null-safe.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.calendar import DAY_NAMES_EN, SNAPSHOT_TIME, day_name
from statline.functions.text import DIFFICULTY_DEFAULT, slugify


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_keys(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct incoming keys absent from the dimension (null-safe)."""
    inc = incoming.select(*keys).distinct()
    ex = existing.select(*keys)
    return inc.join(ex, _null_safe(inc, ex, keys), "left_anti")


def number_new(existing: DataFrame, fresh: DataFrame, id_col: str,
               order: Sequence[Column | str]) -> DataFrame:
    """Give ``fresh`` rows ids above the existing maximum, in the given order.

    Consecutive ids need one global order. ``fresh`` holds only the keys new
    to a dimension (heroes, contexts, scenarios, calendar days), so the single
    ordered window runs over at most a dimension's worth of rows, never facts.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top"))
    order_cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    w = Window.orderBy(*order_cols)
    return (fresh.join(F.broadcast(top), how="inner")
            .withColumn(id_col, (F.col("_top") + F.row_number().over(w)).cast("long"))
            .drop("_top"))


def get_or_create(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], id_col: str,
                  order: Sequence[Column | str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve natural keys to ids, inserting unseen keys.

    Returns (mapping of every incoming key to its id with ``is_new``, rows to
    append to the dimension).
    """
    fresh = number_new(existing, new_keys(existing, incoming, keys), id_col, order or list(keys))
    inc = incoming.select(*keys).distinct()
    known = existing.select(id_col, *keys)
    matched = (inc.join(known, _null_safe(inc, known, keys), "inner")
               .select(*[inc[k] for k in keys], known[id_col], F.lit(False).alias("is_new")))
    mapping = matched.unionByName(fresh.select(*keys, id_col, F.lit(True).alias("is_new")))
    return mapping, fresh


def load_time_dimension(dim_time: DataFrame, dates: DataFrame,
                        names: list[str] = DAY_NAMES_EN) -> DataFrame:
    """The time dimension with a 14:00:00 row added for every new date, ids by date."""
    incoming = (dates.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
                .withColumn("snapshot_time", F.lit(SNAPSHOT_TIME)))
    fresh = number_new(dim_time, new_keys(dim_time, incoming, ["snapshot_date", "snapshot_time"]),
                       "time_id", ["snapshot_date"])
    fresh = fresh.select(
        "time_id", "snapshot_date", "snapshot_time",
        day_name(F.col("snapshot_date"), names).alias("day_name"),
        F.month("snapshot_date").alias("month"), F.year("snapshot_date").alias("year"))
    return dim_time.select(*fresh.columns).unionByName(fresh)


def refresh_hero_dimension(dim_hero: DataFrame, roster: DataFrame,
                           difficulties: DataFrame) -> DataFrame:
    """New roster heroes are added; known heroes get the extracted difficulty if any.

    A hero with no extracted difficulty keeps its stored value, so a missing
    gallery page never resets the dimension. New heroes take the roster role
    and their difficulty or the default, with ids in roster order.
    """
    incoming = (roster.withColumn("slug", slugify(F.col("hero")))
                .join(difficulties.select("slug", F.col("difficulty").alias("new_difficulty")),
                      "slug", "left"))
    known = (dim_hero.join(incoming.select("hero", "new_difficulty"), "hero", "left")
             .select("hero_id", "hero", "role",
                     F.coalesce(F.col("new_difficulty"), F.col("difficulty")).alias("difficulty")))
    fresh_rows = incoming.join(dim_hero.select("hero"), "hero", "left_anti")
    fresh = number_new(dim_hero, fresh_rows, "hero_id", ["ordinal", "hero"]).select(
        "hero_id", "hero", "role",
        F.coalesce(F.col("new_difficulty"), F.lit(DIFFICULTY_DEFAULT)).alias("difficulty"))
    return known.unionByName(fresh)


def fill_null_role(dim_hero: DataFrame, roster: DataFrame) -> DataFrame:
    """Set a hero's role from the roster only where the stored role is null."""
    r = roster.groupBy("hero").agg(F.min_by("role", "ordinal").alias("roster_role"))
    return (dim_hero.join(r, "hero", "left")
            .select("hero_id", "hero", F.coalesce("role", "roster_role").alias("role"), "difficulty"))


def add_missing_heroes(dim_hero: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster heroes absent from the dimension, with new ids in roster order.

    Returns (whole new dimension, the added rows).
    """
    fresh_rows = roster.join(dim_hero.select("hero"), "hero", "left_anti")
    fresh = number_new(dim_hero, fresh_rows, "hero_id", ["ordinal", "hero"]).select(
        "hero_id", "hero", "role", F.lit(DIFFICULTY_DEFAULT).alias("difficulty"))
    return dim_hero.select("hero_id", "hero", "role", "difficulty").unionByName(fresh), fresh


def date_range(spark, start, end) -> DataFrame:
    """One row per date in [start, end]; empty when start is after end."""
    from statline.operators.filters import _as_date

    s, e = _as_date(start), _as_date(end)
    if s is None or e is None or s > e:
        return spark.createDataFrame([], "snapshot_date date")
    frame = spark.range(1).select(F.lit(s).alias("s"), F.lit(e).alias("e"))
    return frame.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("snapshot_date"))


def rows_per_date(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fact rows per snapshot_date, counted through the time dimension."""
    counts = fact.groupBy("time_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(dim_time.select("time_id", "snapshot_date"), "time_id")
            .groupBy("snapshot_date").agg(F.sum("n").cast("long").alias("existing_rows")))


def skip_loaded_dates(spark, fact: DataFrame, dim_time: DataFrame, start, end,
                      min_rows: int = 1) -> DataFrame:
    """Each date of the range with its existing fact rows and whether it still needs loading."""
    days = date_range(spark, start, end)
    existing = rows_per_date(fact, dim_time)
    return (days.join(existing, "snapshot_date", "left")
            .select("snapshot_date", F.coalesce("existing_rows", F.lit(0)).cast("long")
                    .alias("existing_rows"))
            .withColumn("to_load", F.col("existing_rows") < F.lit(min_rows)))
