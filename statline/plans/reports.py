"""Day report jobs: summary, platform gap, role ranking, and the gate.

Each job reads the warehouse under ``root``. ``as_of`` is the run date; when
it is omitted the latest day with wide rows is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.operators import reports as R
from statline.operators.filters import DateLike
from statline.plans.warehouse import WIDE_CTE, sql_round_mean, wide_rows
from statline.session import scratch_root
from statline.sources.sinks import refresh_report


def daily_summary(spark: SparkSession, root: str, as_of: DateLike = None,
                  out: str | None = None) -> DataFrame:
    """Top 10 heroes of the run date; replaces the stored summary table."""
    out = out or scratch_root(spark, "reports")
    return refresh_report(R.daily_summary(wide_rows(spark, root), as_of), out, "daily_summary")


def platform_gap(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    return R.platform_gap(wide_rows(spark, root), as_of)


def role_ranking(spark: SparkSession, root: str, as_of: DateLike = None) -> DataFrame:
    return R.role_ranking(wide_rows(spark, root), as_of)


def validate_load(spark: SparkSession, root: str, as_of: DateLike = None,
                  fail: bool = True) -> DataFrame:
    """The gate's two checks; the job raises when one fails, unless ``fail`` is off."""
    checks = R.validate_load(wide_rows(spark, root), as_of)
    if fail:
        R.raise_on_failure(checks)
    return checks


def refresh_daily_reports(spark: SparkSession, root: str, as_of: DateLike = None,
                          out: str | None = None, fail: bool = True) -> DataFrame:
    """Rebuild the three day reports, then gate on the day's facts and summary.

    Each report replaces its table entirely. The gate counts the rows written
    to the summary table, writes its own result, and then fails the run if a
    check did not pass.
    """
    out = out or scratch_root(spark, "reports")
    wide = wide_rows(spark, root)
    as_of = as_of or R.latest_date(wide)
    summary = refresh_report(R.daily_summary(wide, as_of), out, "daily_summary")
    refresh_report(R.platform_gap(wide, as_of), out, "platform_gap")
    refresh_report(R.role_ranking(wide, as_of), out, "role_ranking")
    checks = refresh_report(R.validate_counts(R.rows_of_day(wide, as_of), summary), out,
                            "load_checks")
    if fail:
        R.raise_on_failure(checks)
    return checks


_LATEST_DAY = "(SELECT max(snapshot_date) FROM wide)"

# Top 10 heroes of the latest day by exact mean win, means rounded half up.
DAILY_SUMMARY_SQL = WIDE_CTE + f"""
, g AS (
  SELECT snapshot_date, hero, role, sum(win_h) * 1.0 / count(win_h) AS w,
         {sql_round_mean('win_h')} AS mean_win, {sql_round_mean('pick_h')} AS mean_pick
  FROM wide WHERE snapshot_date = {_LATEST_DAY}
  GROUP BY snapshot_date, hero, role
)
SELECT snapshot_date, hero, role, mean_win, mean_pick,
       CAST(row_number() OVER (ORDER BY w DESC NULLS LAST, hero, role NULLS LAST) AS INTEGER) AS ranking
FROM g QUALIFY ranking <= 10
"""

# PC and Console mean win per hero on the latest day, and the exact difference rounded.
PLATFORM_GAP_SQL = WIDE_CTE + f"""
, g AS (
  SELECT snapshot_date, hero, role,
         sum(CASE WHEN platform = 'PC' THEN win_h END) AS a_s,
         count(CASE WHEN platform = 'PC' THEN win_h END) AS a_n,
         sum(CASE WHEN platform = 'Console' THEN win_h END) AS b_s,
         count(CASE WHEN platform = 'Console' THEN win_h END) AS b_n
  FROM wide WHERE snapshot_date = {_LATEST_DAY}
  GROUP BY snapshot_date, hero, role
)
SELECT snapshot_date, hero, role,
       CAST(floor((2 * a_s + a_n) / (2.0 * a_n)) / 100.0 AS DOUBLE) AS win_pc,
       CASE WHEN b_n > 0 THEN CAST(floor((2 * b_s + b_n) / (2.0 * b_n)) / 100.0 AS DOUBLE) END AS win_console,
       CASE WHEN b_n > 0 THEN CAST(sign(a_s * b_n - b_s * a_n)
            * floor((2 * abs(a_s * b_n - b_s * a_n) + a_n * b_n) / (2.0 * a_n * b_n)) / 100.0 AS DOUBLE) END AS diff
FROM g WHERE a_n > 0
"""

# Mean win and pick per role and hero on the latest day, rounded half up.
ROLE_RANKING_SQL = WIDE_CTE + f"""
SELECT snapshot_date, role, hero, {sql_round_mean('win_h')} AS mean_win,
       {sql_round_mean('pick_h')} AS mean_pick
FROM wide WHERE snapshot_date = {_LATEST_DAY} AND role IS NOT NULL
GROUP BY snapshot_date, role, hero
ORDER BY role, sum(win_h) * 1.0 / count(win_h) DESC NULLS LAST, hero
"""

# Day's wide rows and summary rows, each passing when non-zero.
VALIDATE_LOAD_SQL = WIDE_CTE + f"""
, day AS (SELECT * FROM wide WHERE snapshot_date = {_LATEST_DAY}),
summary AS (SELECT DISTINCT hero, role FROM day)
SELECT 'facts' AS "check", count(*) AS rows, count(*) > 0 AS passed FROM day
UNION ALL
SELECT 'summary', least(count(*), 10), count(*) > 0 FROM summary
"""
