"""Landing-side jobs: extraction from pages, cleaning, audits and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.calendar import business_date
from statline.functions.text import WHITESPACE_CLASS as _WS
from statline.operators import cleaning as C
from statline.operators import enrich as EN
from statline.session import scratch_root
from statline.sources import pages as P
from statline.sources.sinks import refresh_report, write_table
from statline.sources.tables import Tables

BUSINESS_ZONE = "America/Merida"


def extract_rate_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Observation rows from every landed stats page.

    Writes the rows as a raw observation table and the per-page report
    (rows per page, failed pages) beside it; returns the stored rows.
    """
    out = out or scratch_root(spark, "extract")
    pages = Tables(spark, root).rate_pages
    rows = refresh_report(P.extract_rate_cells(pages), out, "extracted_observations")
    refresh_report(extraction_report(pages, rows), out, "extraction_audit")
    return rows


def extraction_report(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Per page: rows extracted and whether the page failed (no html or no rows)."""
    counts = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("rows"))
    return (pages.select("page_id", "snapshot_date", "platform", "region", "queue", "tier",
                         F.col("html").isNull().alias("_null"))
            .join(counts, "page_id", "left")
            .select("page_id", "snapshot_date", "platform", "region", "queue", "tier",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    (F.col("_null") | F.coalesce(F.col("rows"), F.lit(0)).eqNullSafe(0)).alias("failed")))


def extraction_audit(spark: SparkSession, root: str) -> DataFrame:
    pages = Tables(spark, root).rate_pages
    return extraction_report(pages, P.extract_rate_cells(pages))


def extraction_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    return P.crosscheck_cells(Tables(spark, root).rate_pages)


def extract_difficulty(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_difficulty(Tables(spark, root).roster_pages)


def difficulty_history(spark: SparkSession, root: str) -> DataFrame:
    """Per (gallery page, slug) the difficulty read, and whether it changed since the slug's previous page."""
    d = P.page_difficulties(Tables(spark, root).roster_pages)
    w = Window.partitionBy("slug").orderBy("fetched_at", "page_id")
    prev = F.lag("difficulty").over(w)
    return d.select("page_id", "slug", "fetched_at", "difficulty",
                    F.coalesce(prev != F.col("difficulty"), F.lit(False)).alias("changed"))


def clean_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean all raw observations.

    Writes the kept rows, a quarantine of rejected rows with their reason
    and a one-row record of rows in, kept and dropped; returns the kept rows.
    """
    out = out or scratch_root(spark, "clean")
    # Rows are read, normalised and judged once; all three results come from what that wrote.
    tagged = write_table(C.with_reasons(Tables(spark, root).raw_observations), out, "judged_observations")
    kept = write_table(C.kept_rows(tagged), out, "clean_observations")
    write_table(tagged.where("reject_reason is not null"), out, "quarantine")
    write_table(C.run_record(tagged, kept), out, "cleaning_runs")
    return kept


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_observations(Tables(spark, root).raw_observations)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaning_audit(Tables(spark, root).raw_observations)


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return C.dedup_keep_first(Tables(spark, root).raw_observations)


def late_arrivals(spark: SparkSession, root: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Per snapshot date: all rows, rows landing after that business day, largest delay."""
    raw = Tables(spark, root).raw_observations
    landed = business_date(F.col("landed_at"), zone)
    delay = F.datediff(landed, F.col("snapshot_date"))
    return (raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(landed > F.col("snapshot_date")).cast("long").alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days")))


def late_leader_change(spark: SparkSession, root: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Per snapshot date: whether rows landing after the business day changed the day's leader.

    A report sent at the end of the day shows the on-time leader; a changed
    day needs a corrected report.
    """
    return C.late_leader_change(Tables(spark, root).raw_observations, zone)


def unmatched_slugs(spark: SparkSession, root: str) -> DataFrame:
    return EN.unmatched_slugs(cleaned(spark, root), Tables(spark, root).roster)


def hero_slug_resolution(spark: SparkSession, root: str,
                         aliases: list[tuple[str, str]] | None = None) -> DataFrame:
    alias_df = spark.createDataFrame(aliases or [], "alias string, slug string")
    return EN.hero_slug_resolution(cleaned(spark, root), Tables(spark, root).roster, alias_df)


def approx_distinct_heroes_per_day(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Per date: exact rows, approximate distinct slugs and contexts (HyperLogLog++)."""
    c = cleaned(spark, root)
    ctx = F.struct("platform", "region", "queue", "tier")
    return c.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("slug", rsd).cast("long").alias("heroes"),
        F.approx_count_distinct(ctx, rsd).cast("long").alias("contexts"))


OBS_KEY = ["snapshot_date", "slug", "platform", "region", "queue", "tier"]


def page_observation_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rates read from pages against delivered observations for the same key."""
    t = Tables(spark, root)
    extracted = P.extract_rate_cells(t.rate_pages)
    first_page = C.first_per_key(extracted.select(*OBS_KEY, "page_id", "win_rate", "pick_rate"),
                                 OBS_KEY, "page_id")
    left = first_page.select(*OBS_KEY, F.col("win_rate").alias("page_win"),
                             F.col("pick_rate").alias("page_pick"), F.lit(True).alias("_l"))
    right = C.clean_observations(t.raw_observations).select(
        *OBS_KEY, F.col("win_rate").cast("double").alias("obs_win"),
        F.col("pick_rate").cast("double").alias("obs_pick"), F.lit(True).alias("_r"))
    cond = None
    for k in OBS_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    j = left.join(right, cond, "full_outer")

    def differs(a, b):
        return (a.isNull() != b.isNull()) | (F.abs(a - b) > 0.005)

    status = (F.when(right["_r"].isNull(), "page_only").when(left["_l"].isNull(), "observation_only")
              .when(F.coalesce(differs(F.col("page_win"), F.col("obs_win")), F.lit(False))
                    | F.coalesce(differs(F.col("page_pick"), F.col("obs_pick")), F.lit(False)),
                    "value_diff"))
    keys = [F.coalesce(left[k], right[k]).alias(k) for k in OBS_KEY]
    out = j.select(*keys, status.alias("status"), "page_win", "page_pick", "obs_win", "obs_pick")
    return out.where(F.col("status").isNotNull())


# ---- DuckDB statements of the same results, over views named like the tables ----


def squash_sql(c: str) -> str:
    """DuckDB text that trims and squashes white space like ``squash_whitespace``."""
    return f"regexp_replace(regexp_replace({c}, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')"


_SLUG = "replace(replace(replace(lower(hero), ' ', '-'), ':', ''), '.', '')"

# Raw rows with normalised text and their first failed rule, and the kept rows.
CLEAN_CTE = f"""
WITH n AS (
  SELECT seq, batch_id, landed_at, snapshot_date, queue, tier, win_rate, pick_rate,
         {squash_sql('slug')} AS slug, {squash_sql('platform')} AS platform, {squash_sql('region')} AS region
  FROM raw_observations),
r AS (
  SELECT *, CASE WHEN slug IS NULL OR slug = '' THEN 'missing_slug'
                 WHEN win_rate IS NULL OR pick_rate IS NULL THEN 'missing_rate'
                 WHEN isnan(win_rate) OR isnan(pick_rate) OR isinf(win_rate) OR isinf(pick_rate)
                      OR win_rate < 0 OR win_rate > 100 OR pick_rate < 0 OR pick_rate > 100
                 THEN 'out_of_range' END AS reason
  FROM n),
clean AS (
  SELECT seq, snapshot_date, slug, platform, region, queue, tier,
         CAST(round(win_rate, 2) AS DECIMAL(5,2)) AS win_rate,
         CAST(round(pick_rate, 2) AS DECIMAL(5,2)) AS pick_rate
  FROM r WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, slug, platform, region, queue, tier ORDER BY seq) = 1)
"""

# The kept observations.
CLEAN_OBSERVATIONS_SQL = CLEAN_CTE + "SELECT * FROM clean"

# Rows per cleaning outcome and the total.
CLEANING_AUDIT_SQL = CLEAN_CTE + """
, k AS (SELECT count(*) AS n FROM r WHERE reason IS NULL
        GROUP BY snapshot_date, slug, platform, region, queue, tier),
c AS (SELECT reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY reason
      UNION ALL SELECT 'duplicate', CAST(sum(n - 1) AS BIGINT) FROM k
      UNION ALL SELECT 'kept', count(*) FROM k)
SELECT reason, rows, rows * 1.0 / (SELECT count(*) FROM raw_observations) AS share FROM c WHERE rows > 0
UNION ALL SELECT 'total', count(*), 1.0 FROM raw_observations
"""

# The smallest-seq raw row per observation key.
DEDUP_KEEP_FIRST_SQL = """
SELECT seq, batch_id, landed_at, snapshot_date, slug, platform, region, queue, tier, win_rate, pick_rate
FROM raw_observations
QUALIFY row_number() OVER (PARTITION BY snapshot_date, slug, platform, region, queue, tier ORDER BY seq) = 1
"""

# Rows, late rows and largest landing delay per snapshot date in the business zone.
LATE_ARRIVALS_SQL = f"""
WITH l AS (SELECT snapshot_date, CAST(timezone('{BUSINESS_ZONE}', landed_at) AS DATE) AS landed
           FROM raw_observations)
SELECT snapshot_date, count(*) AS rows, count(CASE WHEN landed > snapshot_date THEN 1 END) AS late_rows,
       CAST(max(landed - snapshot_date) AS INTEGER) AS max_delay_days
FROM l GROUP BY snapshot_date
"""

# Day leaders by exact mean win from on-time rows and from all rows, each cleaned alike.
LATE_LEADER_CHANGE_SQL = f"""
WITH n AS (
  SELECT seq, snapshot_date, queue, tier, win_rate, pick_rate,
         {squash_sql('slug')} AS slug, {squash_sql('platform')} AS platform, {squash_sql('region')} AS region,
         CAST(timezone('{BUSINESS_ZONE}', landed_at) AS DATE) <= snapshot_date AS on_time
  FROM raw_observations),
v AS (
  SELECT * FROM n
  WHERE slug IS NOT NULL AND slug <> '' AND win_rate IS NOT NULL AND pick_rate IS NOT NULL
    AND NOT (isnan(win_rate) OR isnan(pick_rate) OR isinf(win_rate) OR isinf(pick_rate)
             OR win_rate < 0 OR win_rate > 100 OR pick_rate < 0 OR pick_rate > 100)),
b AS (SELECT 'final' AS variant, * FROM v UNION ALL SELECT 'on_time' AS variant, * FROM v WHERE on_time),
k AS (
  SELECT variant, snapshot_date, slug,
         CAST(CAST(round(win_rate, 2) AS DECIMAL(5,2)) * 100 AS BIGINT) AS w
  FROM b
  QUALIFY row_number() OVER (PARTITION BY variant, snapshot_date, slug, platform, region, queue, tier
                             ORDER BY seq) = 1),
m AS (SELECT variant, snapshot_date, slug, sum(w) * 1.0 / count(w) / 100 AS mean_win
      FROM k GROUP BY variant, snapshot_date, slug),
l AS (SELECT * FROM m
      QUALIFY row_number() OVER (PARTITION BY variant, snapshot_date ORDER BY mean_win DESC, slug) = 1),
d AS (SELECT snapshot_date,
             count(CASE WHEN CAST(timezone('{BUSINESS_ZONE}', landed_at) AS DATE) > snapshot_date THEN 1 END)
               AS late_rows
      FROM raw_observations GROUP BY snapshot_date)
SELECT d.snapshot_date, d.late_rows, o.slug AS on_time_leader, o.mean_win AS on_time_mean,
       f.slug AS final_leader, f.mean_win AS final_mean, o.slug IS DISTINCT FROM f.slug AS changed
FROM d LEFT JOIN l o ON o.variant = 'on_time' AND o.snapshot_date = d.snapshot_date
LEFT JOIN l f ON f.variant = 'final' AND f.snapshot_date = d.snapshot_date
"""

# Cleaned slugs that match no roster slug.
UNMATCHED_SLUGS_SQL = CLEAN_CTE + f"""
SELECT slug, count(*) AS rows, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM clean WHERE slug NOT IN (SELECT {_SLUG} FROM roster) GROUP BY slug
"""

# Each cleaned slug resolved through the computed roster slug (no aliases).
HERO_SLUG_RESOLUTION_SQL = CLEAN_CTE + f"""
, rs AS (SELECT {_SLUG} AS slug, arg_min(hero, ordinal) AS hero FROM roster GROUP BY 1)
SELECT c.slug, rs.hero, CASE WHEN rs.hero IS NOT NULL THEN 'slug' ELSE 'none' END AS via, count(*) AS rows
FROM clean c LEFT JOIN rs USING (slug) GROUP BY c.slug, rs.hero
"""
