"""The likeliest roster hero for each delivered slug that matches none."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statline.functions.text import slugify

EDITS = 2


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode's composed form, in which an accented letter is one character; only distinct slugs come here."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _without_one(text: Column) -> Column:
    """The text itself and every text that is left when one character is deleted."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_append(F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))), text)


def deletions(text: Column) -> Column:
    """All texts that up to two deletions leave.

    Two texts that differ by at most two edits have one of these in common, so near texts are found by an
    equality join instead of comparing every pair.
    """
    return F.array_distinct(F.flatten(F.transform(_without_one(text), _without_one)))


def repair_slugs(unmatched: DataFrame, roster: DataFrame) -> DataFrame:
    """For each unmatched slug the roster hero with the fewest edits, two at most; ties go to the first in the roster.

    ``candidates`` says how many heroes are equally near, so 1 is a clear proposal. ``hero_slug`` is the slug that the
    hero's observations have. Slugs much longer than any hero's can't match and are not spelled out.
    """
    heroes = roster.select("hero", "ordinal", slugify(F.col("hero")).alias("hero_slug")).distinct().withColumn("name", composed(F.lower("hero_slug")))
    slugs = unmatched.select("slug", "rows").withColumn("text", composed(F.lower("slug")))
    longest = F.broadcast(heroes.agg(F.max(F.length("name")).alias("longest")))
    spelled = slugs.join(longest).where(F.length("text") <= F.col("longest") + EDITS).select("slug", "text", F.explode(deletions(F.col("text"))).alias("part"))
    known = heroes.select("hero", "ordinal", "hero_slug", "name", F.explode(deletions(F.col("name"))).alias("part"))
    near = spelled.join(known, "part").drop("part").distinct().withColumn("edits", F.levenshtein("text", "name")).where(F.col("edits") <= EDITS)
    best = near.groupBy("slug", "edits").agg(F.count("*").alias("candidates"), F.min_by(F.struct("hero", "hero_slug"), "ordinal").alias("first"))
    best = best.groupBy("slug").agg(F.min_by(F.struct("first", "edits", "candidates"), "edits").alias("b"))
    return slugs.join(best, "slug", "left").select("slug", F.col("b.first.hero").alias("hero"), F.col("b.edits").alias("edits"), F.coalesce("b.candidates", F.lit(0)).cast("long").alias("candidates"),
                                                   "rows", F.col("b.first.hero_slug").alias("hero_slug"))
