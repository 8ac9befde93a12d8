"""Mix documents from several sources to target weights.

The budget is poured over the sources in proportion to their weights. A source that would have to be
repeated more often than allowed is held at that limit, and what it can't take goes to the others, again
by weight, until no source is above its limit. A source then gives all its documents a whole number of
times and a seeded share of them once more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.words import count_words, saved

#: Parts into which a source's documents of about one size are dealt by a hash; the extra share is some of them.
PARTS = 1024
#: Rows that may be sent to every executor.
SMALL = 50_000


def source_key(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def water_fill(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target``.

    ``sources`` has one row per source with ``size`` and ``weight``; null weights count as 0. The targets
    sum to ``share`` times all sizes, or less if every source with a weight is at its limit of ``most``
    times its size.
    """
    weight, limit = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)), most * F.col("size")
    level, held = float("inf"), -1
    total = (sources.agg(F.sum("size")).first()[0] or 0) * share
    while True:
        full = limit <= F.when(weight > 0, F.lit(level) * weight).otherwise(0.0) if held >= 0 else F.lit(False)
        now = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        if now[0] == held or not now[2]:
            break
        held, level = now[0], (total - (now[1] or 0)) / now[2]
    return sources.withColumn("target", F.when(weight > 0, F.least(limit, F.lit(level) * weight)).otherwise(0.0))


def _extra_parts(share_of: Callable[[pd.DataFrame], float]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each size band of one source, how many of its parts are taken once more.

    Bands go from large documents to small ones, and each makes up for what the one before it took too
    much or too little, so that a source ends within about one small document of its target.
    """
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        share, owed, rows = share_of(cells), 0.0, []
        for band, part in sorted(cells.groupby("band"), reverse=True):
            part = part.sort_values("part")
            reached = np.concatenate([[0], part["size"].cumsum()])
            owed += share * reached[-1]
            cut = int(np.abs(reached - owed).argmin())
            owed -= reached[cut]
            rows.append((cells["key"].iloc[0], band, int(part["part"].iloc[cut - 1]) + 1 if cut else 0))
        return pd.DataFrame(rows, columns=["key", "band", "extra"])
    return run


def mix(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often each document is taken.

    ``weights`` has a row (``source``, ``weight``) per source; a null source is a source, and one without
    a row has weight 0. Returns ``document`` (a struct of all its columns), ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``, from 0 to ``most``. The same seed takes the same
    documents; rows that repeat an id are taken alike. Texts that are null or empty have size 0.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(f"document.{id_column}")), F.lit(PARTS)).cast("int")
    sized = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), count_words(F.col(text_column)).alias("size"))
    sized = sized.select("*", source_key(F.col(f"document.{source_column}")).alias("key"), F.floor(F.log2(F.col("size") + 1.0)).cast("int").alias("band"), part.alias("part"))
    cells = saved(sized.groupBy("key", "band", "part").agg(F.sum("size").alias("size")))
    weights = weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double")).groupBy("key").agg(F.sum("weight").alias("weight"))
    sources = cells.groupBy("key").agg(F.sum("size").alias("size")).join(weights, "key", "left")
    sources = saved(water_fill(saved(sources), share, most)).select("key", F.col("size").alias("source_size"), "target")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.least(F.floor(times + 1e-9), F.lit(most)).cast("int")
    shares = cells.join(sources.select("key", F.greatest(times - whole, F.lit(0.0)).alias("share")), "key")
    extra = shares.groupBy("key").applyInPandas(_extra_parts(lambda cells: cells["share"].iloc[0]), "key string, band int, extra int")
    plan = saved(extra.join(sources, "key").select("key", "band", "extra", "source_size", "target", whole.alias("whole")))
    if plan.count() <= SMALL:
        plan = F.broadcast(plan)
    return sized.join(plan, ["key", "band"]).select("document", "size", "source_size", "target", (F.col("whole") + (F.col("part") < F.col("extra")).cast("int")).alias("copies"))
