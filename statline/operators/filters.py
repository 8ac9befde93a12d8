"""Row filters over wide rows: optional exact or list filters, case-free lookups
and the three notions of "which day"."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace
from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Value = Union[str, Sequence[str], None]
DateLike = Union[str, dt.date, None]


def _as_list(value: Value) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value] if value != "" else []
    return [v for v in value if v is not None]


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Filters:
    """Optional filters on the wide rows.

    Each text field takes one value or a list; an absent or empty value means
    no filter. Comparison is exact and case-sensitive, and a null never
    matches a given filter. ``start`` and ``end`` bound ``snapshot_date``
    inclusively. Dashboard panels that ignore some filters use ``without``.
    """

    hero: Value = None
    role: Value = None
    platform: Value = None
    region: Value = None
    map_name: Value = None
    tier: Value = None
    game_mode: Value = None
    start: DateLike = None
    end: DateLike = None

    def without(self, *names: str) -> "Filters":
        return replace(self, **{n: None for n in names})

    def predicate(self) -> Column | None:
        preds: list[Column] = []
        for f in fields(self):
            if f.name in ("start", "end"):
                continue
            values = _as_list(getattr(self, f.name))
            if len(values) == 1:
                preds.append(F.col(f.name) == F.lit(values[0]))
            elif values:
                preds.append(F.col(f.name).isin(values))
        start, end = _as_date(self.start), _as_date(self.end)
        if start is not None:
            preds.append(F.col("snapshot_date") >= F.lit(start))
        if end is not None:
            preds.append(F.col("snapshot_date") <= F.lit(end))
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out

    def apply(self, df: DataFrame) -> DataFrame:
        pred = self.predicate()
        return df if pred is None else df.where(pred)


NO_FILTERS = Filters()


def equals_ignore_case(column: str, value: str | None) -> Column | None:
    """Equality ignoring case (accents and white space still matter)."""
    if value is None:
        return None
    return F.lower(F.col(column)) == F.lower(F.lit(value))


def where_ignore_case(df: DataFrame, **values: str | None) -> DataFrame:
    for column, value in values.items():
        pred = equals_ignore_case(column, value)
        if pred is not None:
            df = df.where(pred)
    return df


def latest_time_id(fact: DataFrame) -> DataFrame:
    """One-row frame with the largest time id in the fact table, orphans included."""
    return fact.agg(F.max("time_id").alias("time_id"))


def latest_snapshot(wide: DataFrame, fact: DataFrame, dim_time: DataFrame | None = None) -> DataFrame:
    """Wide rows of the latest loaded snapshot: the largest time id of the whole fact.

    The id, not the date, decides; after a backfill it may be an older day.
    With the time dimension given, the id and its date are resolved first
    (one value each) and applied as literals, so a date-partitioned fact is
    read from a single partition. Without it, the one-row id frame is
    broadcast and the filter runs as a map-side join.
    """
    if dim_time is None:
        return wide.join(F.broadcast(latest_time_id(fact)), "time_id", "left_semi")
    found = (latest_time_id(fact).join(dim_time.select("time_id", "snapshot_date"), "time_id", "left")
             .first())
    if found is None or found["time_id"] is None or found["snapshot_date"] is None:
        return wide.where(F.lit(False))
    return wide.where((F.col("time_id") == F.lit(found["time_id"]))
                      & (F.col("snapshot_date") == F.lit(found["snapshot_date"])))


def latest_day(df: DataFrame) -> DataFrame:
    """Rows on the largest snapshot_date left after filtering."""
    last = df.agg(F.max("snapshot_date").alias("snapshot_date"))
    return df.join(F.broadcast(last), "snapshot_date", "left_semi")


def as_of_day(df: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows dated ``as_of``; on a date-partitioned fact this prunes folders."""
    return df.where(F.col("snapshot_date") == F.lit(_as_date(as_of)))
