"""Deliveries whose rates are distributed unlike all earlier ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.calendar import business_date
from statline.session import stored

MEASURES = ("win_rate", "pick_rate")
#: The distance of two equal distributions exceeds this, times the root of the summed inverse counts, once in a hundred times.
CRITICAL = 1.63


def _largest_gaps(cells: pd.DataFrame, dates: pd.DataFrame) -> pd.DataFrame:
    """For each delivery the largest difference between the shares of its own and of earlier values up to any value of this range."""
    dates = dates.sort_values("landing_date").reset_index(drop=True)
    place = pd.Series(dates.index, dates["landing_date"])
    values, rows = np.unique(cells["value"], return_inverse=True)
    columns, order = place[cells["landing_date"]].to_numpy(), np.argsort(rows, kind="stable")
    rows, columns, n = rows[order], columns[order], cells["n"].to_numpy()[order]
    up_to, largest = dates["below"].to_numpy(float), np.zeros(len(dates))
    # Many values are taken in parts, so the table of values by deliveries stays small.
    size = max(1, 2_000_000 // len(dates))
    for at in range(0, len(values), size):
        part = slice(*np.searchsorted(rows, (at, at + size)))
        counts = np.zeros((min(size, len(values) - at) + 1, len(dates)))
        counts[0] = up_to
        np.add.at(counts, (rows[part] - at + 1, columns[part]), n[part])
        counts = counts.cumsum(axis=0)
        earlier = counts.cumsum(axis=1) - counts
        with np.errstate(invalid="ignore", divide="ignore"):
            gaps = np.abs(counts / dates["rows"].to_numpy() - earlier / dates["earlier_rows"].to_numpy())
        largest, up_to = np.maximum(largest, gaps.max(axis=0)), counts[-1]
    return pd.DataFrame({"landing_date": dates["landing_date"], "measure": dates["measure"], "distance": largest})


def delivery_drift(raw: DataFrame, zone: str) -> DataFrame:
    """Per landing date and rate, the distance between the delivered values and all earlier ones, and whether it is too large.

    Values are counted per delivery and dealt by ranges of values, so every task compares all deliveries over its own
    range; where a range begins follows from the counts below it.
    """
    rows = raw.select("seq", business_date(F.col("landed_at"), zone).alias("landing_date"), *MEASURES).distinct()
    values = rows.select("landing_date", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])))
    usable = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    counts = values.groupBy("landing_date", "measure", F.when(usable, F.col("value")).alias("value")).agg(F.count("*").alias("n"))
    counts = stored(counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))

    # From here on there is a row per delivery, measure and range of values.
    earlier = Window.partitionBy("measure").orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    used = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    deliveries = counts.groupBy("measure", "landing_date").agg(F.sum(used).alias("rows"))
    deliveries = stored(deliveries.withColumn("earlier_rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    known = counts.where("value is not null")
    sizes = known.groupBy("measure", "part", "landing_date").agg(F.sum("n").alias("size"))
    grid = known.select("measure", "part").distinct().join(deliveries, "measure").join(sizes, ["measure", "part", "landing_date"], "left")
    before = Window.partitionBy("measure", "landing_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # New names for all columns: both sides of the next step come from the same counts.
    names = [F.col(c).alias(c) for c in ("measure", "part", "landing_date", "rows", "earlier_rows")]
    grid = grid.select(*names, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("below"))

    gaps = known.groupBy("measure", "part").cogroup(grid.groupBy("measure", "part")).applyInPandas(_largest_gaps, "landing_date date, measure string, distance double")
    largest = gaps.groupBy("landing_date", "measure").agg(F.max("distance").alias("distance"))
    both = (F.col("rows") > 0) & (F.col("earlier_rows") > 0)
    found = deliveries.join(largest, ["landing_date", "measure"], "left").withColumn("distance", F.when(both, F.col("distance")))
    limit = F.when(both, CRITICAL * F.sqrt(1 / F.col("rows") + 1 / F.col("earlier_rows")))
    return found.select("landing_date", "measure", "rows", "earlier_rows", "distance", (F.col("distance") > limit).alias("drifted"))
