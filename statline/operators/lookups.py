"""Read queries over dimensions and slices of the wide rows.

Text arguments match ignoring case. Predicates on dimension attributes are
pushed by Catalyst to the dimension side of the star join, so the fact scan
only meets the few matching ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators.filters import DateLike, _as_date, latest_snapshot, where_ignore_case
from statline.operators.ranking import top_k

SLICE_COLUMNS = ["hero", "role", "platform", "game_mode", "tier", "region", "map_name",
                 "win_rate", "pick_rate", "snapshot_date", "snapshot_time"]


def list_heroes(dim_hero: DataFrame, role: str | None = None) -> DataFrame:
    return where_ignore_case(dim_hero, role=role).select("hero_id", "hero", "role", "difficulty")


def list_snapshots(dim_time: DataFrame) -> DataFrame:
    """The time dimension by date, then time, newest first (never by id)."""
    return dim_time.orderBy(F.col("snapshot_date").desc(), F.col("snapshot_time").desc(),
                            F.col("time_id").desc())


def list_maps(dim_scenario: DataFrame, region: str | None = None) -> DataFrame:
    return (where_ignore_case(dim_scenario, region=region)
            .select("scenario_id", "region", "map_name").orderBy("region", "map_name", "scenario_id"))


def latest_rates(wide: DataFrame, fact: DataFrame, platform: str | None = None,
                 region: str | None = None, map_name: str | None = None,
                 dim_time: DataFrame | None = None) -> DataFrame:
    """Wide rows of the largest time id in the fact, optionally filtered, by win descending."""
    rows = where_ignore_case(latest_snapshot(wide, fact, dim_time), platform=platform, region=region,
                             map_name=map_name)
    return rows.orderBy(F.col("win_rate").desc_nulls_last(), "hero", "platform", "game_mode",
                        "tier", "region", "map_name").select(*SLICE_COLUMNS)


def _top_rows(wide: DataFrame, fact: DataFrame, metric: str, limit: int, platform: str,
              region: str, map_name: str, dim_time: DataFrame | None = None) -> DataFrame:
    rows = where_ignore_case(latest_snapshot(wide, fact, dim_time), platform=platform, region=region,
                             map_name=map_name)
    top = top_k(rows, [F.col(metric).desc_nulls_last(), "hero", "game_mode", "tier"], limit)
    return top.select("rank", "hero", "role", "game_mode", "win_rate", "pick_rate",
                      "snapshot_date", "snapshot_time")


def top_win_rate(wide: DataFrame, fact: DataFrame, limit: int = 10, platform: str = "PC",
                 region: str = "Americas", map_name: str = "Harrowgate",
                 dim_time: DataFrame | None = None) -> DataFrame:
    return _top_rows(wide, fact, "win_rate", limit, platform, region, map_name, dim_time)


def top_pick_rate(wide: DataFrame, fact: DataFrame, limit: int = 10, platform: str = "PC",
                  region: str = "Americas", map_name: str = "Harrowgate",
                  dim_time: DataFrame | None = None) -> DataFrame:
    return _top_rows(wide, fact, "pick_rate", limit, platform, region, map_name, dim_time)


def hero_by_map(wide: DataFrame, fact: DataFrame, hero: str, platform: str = "PC",
                region: str = "Americas", dim_time: DataFrame | None = None) -> DataFrame:
    """One hero's latest rows across maps, win descending with nulls first."""
    rows = where_ignore_case(latest_snapshot(wide, fact, dim_time), hero=hero, platform=platform,
                             region=region)
    return (rows.orderBy(F.col("win_rate").desc_nulls_first(), "map_name", "game_mode", "tier")
            .select("map_name", "game_mode", "tier", "win_rate", "pick_rate"))


def hero_by_region(wide: DataFrame, fact: DataFrame, hero: str, platform: str = "PC",
                   map_name: str = "Harrowgate", dim_time: DataFrame | None = None) -> DataFrame:
    rows = where_ignore_case(latest_snapshot(wide, fact, dim_time), hero=hero, platform=platform,
                             map_name=map_name)
    return (rows.orderBy("region", "game_mode", "tier")
            .select("region", "game_mode", "tier", "win_rate", "pick_rate", "snapshot_date",
                    "snapshot_time"))


def hero_history(wide: DataFrame, hero: str) -> DataFrame:
    """Every wide row of one hero, newest first; empty when the hero has none."""
    rows = where_ignore_case(wide, hero=hero)
    return (rows.orderBy(F.col("snapshot_date").desc(), F.col("snapshot_time").desc(),
                         "platform", "game_mode", "tier", "region", "map_name")
            .select("snapshot_date", "snapshot_time", "day_name", "platform", "game_mode", "tier",
                    "region", "map_name", "win_rate", "pick_rate"))


def hero_series(wide: DataFrame, hero: str, platform: str = "PC", region: str = "Americas",
                map_name: str = "Harrowgate") -> DataFrame:
    """One hero's unaggregated rates over time for one slice, oldest first."""
    rows = where_ignore_case(wide, hero=hero, platform=platform, region=region, map_name=map_name)
    return (rows.orderBy("snapshot_date", "snapshot_time", "game_mode", "tier")
            .select("snapshot_date", "snapshot_time", "day_name", "game_mode", "tier",
                    "win_rate", "pick_rate"))


def compare_dates(wide: DataFrame, hero: str, date1: DateLike, date2: DateLike,
                  platform: str = "PC", region: str = "Americas",
                  map_name: str = "Harrowgate") -> DataFrame:
    """The same slice on two dates, as rows; no difference is computed."""
    days = sorted({_as_date(date1), _as_date(date2)} - {None})
    rows = where_ignore_case(wide, hero=hero, platform=platform, region=region, map_name=map_name)
    rows = rows.where(F.col("snapshot_date").isin(days))
    return (rows.orderBy("snapshot_date", "snapshot_time", "game_mode", "tier")
            .select("snapshot_date", "snapshot_time", "game_mode", "tier", "win_rate", "pick_rate"))

