"""The single steps the larger jobs are built from, each runnable by itself.

Every function here runs one building block (a read, a filter, a column
function, a join or a write) over the whole input tables under ``root``, so
each step can be checked and timed on its own. The larger jobs in
``reports``, ``dashboard``, ``api``, ``ingest`` and ``loads`` compose the same
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions import calendar as CAL
from statline.functions import numeric as NUM
from statline.functions import text as TXT
from statline.operators import cleaning as C
from statline.operators import enrich as EN
from statline.operators import filters as FL
from statline.operators.aggregates import _only_top, top_heroes_by
from statline.operators.reports import rows_of_day
from statline.plans.api import latest_slice
from statline.plans.ingest import BUSINESS_ZONE, CLEAN_CTE
from statline.plans.ingest import squash_sql
from statline.plans.loads import APPLY_ADJUSTMENTS_SQL, apply_adjustments, managed, upsert_facts \
    as upsert_into_store
from statline.plans.warehouse import WIDE_CTE, wide_rows
from statline.session import scratch_root
from statline.sources import pages as P
from statline.sources import tables as TB
from statline.sources.sinks import append_facts as append_fact_rows
from statline.sources.sinks import read_facts

WIDE_COLUMNS = ["hero_id", "context_id", "scenario_id", "time_id", "hero", "role", "platform",
                "game_mode", "tier", "region", "map_name", "snapshot_date", "win_rate", "pick_rate"]
_WIDE_SELECT = ", ".join(WIDE_COLUMNS)


# ---------------------------------------------------------------------------
# Reads, parameterised SQL and writes
# ---------------------------------------------------------------------------

def scan_table(spark: SparkSession, root: str, name: str = "fact_rates") -> DataFrame:
    """A whole table read with its declared schema (columns pruned by later selects)."""
    return TB.read_table(spark, root, name)


def sql_with_params(spark: SparkSession, root: str, min_win: float = 50.0) -> DataFrame:
    """Rows per hero with a win rate of at least ``min_win``, as bound-parameter SQL.

    The value travels as a parameter marker, never spliced into the text.
    """
    text = ("SELECT h.hero, count(*) AS rows FROM fact_rates f "
            "JOIN dim_hero h ON f.hero_id = h.hero_id "
            "WHERE f.win_rate >= :min_win GROUP BY h.hero")
    return TB.sql_with_params(spark, root, text, {"min_win": min_win}, ["fact_rates", "dim_hero"])


def append_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every fact with a calendar row into date partitions; returns the stored rows.

    Facts are range-partitioned on (date, hero) before writing, so one large
    day spreads over several files, each sorted by hero.
    """
    out = out or scratch_root(spark, "append")
    t = TB.Tables(spark, root)
    dated = t.fact_rates.join(t.dim_time.select("time_id", "snapshot_date"), "time_id")
    append_fact_rows(dated.select(*t.fact_rates.columns, "snapshot_date"), out)
    return read_facts(spark, out)


def upsert_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every fact re-rated by the adjustment rules into a managed warehouse.

    On a four-id conflict the new rates replace the stored ones; only the
    touched date partitions are rewritten. Returns the stored facts of the
    touched dates.
    """
    store = managed(spark, root, warehouse)
    rated = apply_adjustments(spark, root).drop("matched_rules")
    dated = rated.join(TB.read_table(spark, root, "dim_time").select("time_id", "snapshot_date"),
                       "time_id")
    # One row per calendar day: the set of touched dates is bounded by the calendar.
    days = dated.select("snapshot_date").distinct()
    upsert_into_store(store, dated, days)
    stored = store.read("fact_rates").join(F.broadcast(days), "snapshot_date", "left_semi")
    return stored.select("hero_id", "context_id", "scenario_id", "time_id", "win_rate", "pick_rate",
                         "snapshot_date")


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------

def filter_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows of the latest snapshot's first slice in name order, matched ignoring case.

    The slice's platform is given upper-cased and its region lower-cased,
    so only case-insensitive equality finds the rows.
    """
    s = latest_slice(spark, root)
    return FL.where_ignore_case(wide_rows(spark, root).select(*WIDE_COLUMNS),
                                platform=(s["platform"] or "").upper(),
                                region=(s["region"] or "").lower(),
                                map_name=s["map_name"])


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations, text normalised, with a slug and both rates present."""
    raw = TB.Tables(spark, root).raw_observations
    return C.drop_incomplete(C.normalise_text(raw)).select(*C.RAW_COLUMNS)


def keep_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations whose two rates are numbers in [0, 100]."""
    return C.keep_in_range(TB.Tables(spark, root).raw_observations).select(*C.RAW_COLUMNS)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows of the fact's largest time id (the latest loaded snapshot)."""
    t = TB.Tables(spark, root)
    return FL.latest_snapshot(wide_rows(spark, root), t.fact_rates, t.dim_time).select(*WIDE_COLUMNS)


def latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows on the largest snapshot date present."""
    return FL.latest_day(wide_rows(spark, root)).select(*WIDE_COLUMNS)


def as_of_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Wide rows of one run date (the latest day with rows when none is given)."""
    return rows_of_day(wide_rows(spark, root), as_of).select(*WIDE_COLUMNS)


def top_n_semi_join(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Every wide row of the n heroes with the highest mean win (ties by name)."""
    rows = wide_rows(spark, root)
    return _only_top(rows, top_heroes_by(rows, n)).select(*WIDE_COLUMNS)


# ---------------------------------------------------------------------------
# Column functions over whole tables
# ---------------------------------------------------------------------------

def parse_percent(spark: SparkSession, root: str) -> DataFrame:
    """Every slot cell of every landed stats page with its text parsed as a percent."""
    pages = TB.Tables(spark, root).rate_pages.where(F.col("html").isNotNull())
    cells = P.slot_cells(pages, ["page_id"])
    return cells.select("page_id", "slot", "pos", "full_text",
                        TXT.parse_percent(F.col("full_text")).alias("value"))


def squash_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Slug, platform and region of every raw observation, trimmed and squashed."""
    raw = TB.Tables(spark, root).raw_observations
    return raw.select("seq", "batch_id", *[TXT.squash_whitespace(F.col(c)).alias(c)
                                           for c in ("slug", "platform", "region")])


def slugify(spark: SparkSession, root: str) -> DataFrame:
    """The join slug of every hero of the hero dimension."""
    h = TB.Tables(spark, root).dim_hero
    return h.select("hero_id", "hero", TXT.slugify(F.col("hero")).alias("slug"))


def match_key(spark: SparkSession, root: str) -> DataFrame:
    """The accent-free, letters-and-digits match key of every hero name."""
    h = TB.Tables(spark, root).dim_hero
    return h.select("hero_id", "hero", TXT.match_key(F.col("hero")).alias("match_key"))


def recode_with_default(spark: SparkSession, root: str) -> DataFrame:
    """Every difficulty cell of every roster page, recoded with the default label."""
    pages = TB.Tables(spark, root).roster_pages.where(F.col("html").isNotNull())
    cells = P.slot_cells(pages, ["page_id"]).where(F.col("slot").rlike(P.DIFFICULTY_SLOT))
    return cells.select(
        "page_id", F.regexp_extract("slot", P.DIFFICULTY_SLOT, 1).alias("slug"), "pos",
        F.col("full_text").alias("text"),
        TXT.recode_with_default(F.col("full_text"), TXT.DIFFICULTY_LABELS, TXT.DIFFICULTY_DEFAULT)
        .alias("difficulty"))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw rates as doubles where missing or not-a-number values become 0."""
    raw = TB.Tables(spark, root).raw_observations
    return raw.select("seq", "snapshot_date", NUM.coerce_rate(F.col("win_rate")).alias("win_rate"),
                      NUM.coerce_rate(F.col("pick_rate")).alias("pick_rate"))


def weekend_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar row with its weekend flag and period label."""
    t = TB.Tables(spark, root).dim_time
    d = F.col("snapshot_date")
    return t.select("time_id", "snapshot_date", CAL.is_weekend(d).alias("is_weekend"),
                    CAL.period_label(d).alias("period"))


def business_date(spark: SparkSession, root: str, zone: str = BUSINESS_ZONE) -> DataFrame:
    """The landing instant of every raw observation as a date in the business time zone."""
    raw = TB.Tables(spark, root).raw_observations
    return raw.select("seq", "landed_at", CAL.business_date(F.col("landed_at"), zone)
                      .alias("landed_date"))


def rescale_clamp(spark: SparkSession, root: str) -> DataFrame:
    """Each hero's mean win and pick on the 0-100 radar scale (win 40-60, pick 0-25)."""
    rows = wide_rows(spark, root).where(F.col("hero").isNotNull())
    g = rows.groupBy("hero").agg(*NUM.mean_parts("win_rate", "win"),
                                 *NUM.mean_parts("pick_rate", "pick"))
    return g.select("hero",
                    NUM.rescale_clamp(NUM.ratio_mean("win_s", "win_n"), 40.0, 20.0).alias("win_score"),
                    NUM.rescale_clamp(NUM.ratio_mean("pick_s", "pick_n"), 0.0, 25.0)
                    .alias("pick_score"))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------

def star_join_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Facts joined to hero, context and calendar by explicit key pairs, renamed for rankings."""
    t = TB.Tables(spark, root)
    f, h, c, d = (t.fact_rates.alias("f"), t.dim_hero.alias("h"), t.dim_context.alias("c"),
                  t.dim_time.alias("d"))
    j = (f.join(h, F.col("f.hero_id") == F.col("h.hero_id"))
         .join(c, F.col("f.context_id") == F.col("c.context_id"))
         .join(d, F.col("f.time_id") == F.col("d.time_id")))
    return j.select(F.col("h.hero").alias("hero_name"), F.col("h.role").alias("hero_role"),
                    F.col("c.platform").alias("platform_name"), F.col("d.snapshot_date").alias("day"),
                    F.col("f.win_rate").alias("win"), F.col("f.pick_rate").alias("pick"))


def fan_out_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse cell that receives a cleaned observation, on every map of its region.

    Observations are joined outward to roster, contexts and scenarios, so
    only matched cells are produced; unmatched slugs drop out.
    """
    t = TB.Tables(spark, root)
    obs = C.clean_observations(t.raw_observations)
    cells = EN.observation_cells(obs, t.roster, t.dim_context, t.dim_scenario,
                                 EN.mode_queue_table(spark))
    return cells.select("snapshot_date", "hero", "context_id", "scenario_id", "win_rate",
                        "pick_rate")


def enrich_with_default(spark: SparkSession, root: str, default_win: float = 50.0,
                        default_pick: float = 5.0) -> DataFrame:
    """Each roster hero with its base rates and difficulty, defaulted where unknown.

    Base rates come from the baseline table (``default_win``/``default_pick``
    otherwise); difficulty from the latest roster page (the default label
    otherwise). Both lookups are keyed left joins.
    """
    t = TB.Tables(spark, root)
    roster = EN.roster_slugs(t.roster)
    base = t.hero_baselines.select("hero", F.col("win_rate").alias("b_win"),
                                   F.col("pick_rate").alias("b_pick"))
    diff = P.extract_difficulty(t.roster_pages)
    j = roster.join(base, "hero", "left").join(diff, "slug", "left")
    return j.select(
        "hero", "role",
        F.coalesce(F.col("difficulty"), F.lit(TXT.DIFFICULTY_DEFAULT)).alias("difficulty"),
        F.coalesce(F.col("b_win"), F.lit(default_win).cast("decimal(5,2)")).alias("base_win"),
        F.coalesce(F.col("b_pick"), F.lit(default_pick).cast("decimal(5,2)")).alias("base_pick"),
        F.col("b_win").isNotNull().alias("has_baseline"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the steps return
# ---------------------------------------------------------------------------

# The fact table as stored.
SCAN_TABLE_SQL = "SELECT * FROM fact_rates"

# Rows per hero with a win rate of at least 50.
SQL_WITH_PARAMS_SQL = """
SELECT h.hero, count(*) AS rows FROM fact_rates f JOIN dim_hero h ON f.hero_id = h.hero_id
WHERE f.win_rate >= 50.0 GROUP BY h.hero
"""

# Every fact with a calendar row, and its date.
APPEND_FACTS_SQL = """
SELECT f.*, t.snapshot_date FROM fact_rates f JOIN dim_time t ON f.time_id = t.time_id
"""

# The re-rated facts of every dated fact key, once per key.
UPSERT_FACTS_SQL = f"""
SELECT DISTINCT a.hero_id, a.context_id, a.scenario_id, a.time_id, a.win_rate, a.pick_rate,
       t.snapshot_date
FROM ({APPLY_ADJUSTMENTS_SQL}) a JOIN dim_time t ON a.time_id = t.time_id
"""

# Wide rows of the latest snapshot's first slice in name order, compared ignoring case.
FILTER_IGNORE_CASE_SQL = WIDE_CTE + f"""
, latest AS (SELECT * FROM wide WHERE time_id = (SELECT max(time_id) FROM fact_rates)),
s AS (SELECT platform, region, map_name FROM latest GROUP BY platform, region, map_name
      ORDER BY platform, region, map_name LIMIT 1)
SELECT {_WIDE_SELECT} FROM wide
WHERE lower(platform) = (SELECT lower(platform) FROM s) AND lower(region) = (SELECT lower(region) FROM s)
  AND lower(map_name) = (SELECT lower(map_name) FROM s)
"""

# Wide rows of the largest time id.
LATEST_SNAPSHOT_SQL = WIDE_CTE + f"""
SELECT {_WIDE_SELECT} FROM wide WHERE time_id = (SELECT max(time_id) FROM fact_rates)
"""

# Wide rows on the largest date.
LATEST_DAY_SQL = WIDE_CTE + f"""
SELECT {_WIDE_SELECT} FROM wide WHERE snapshot_date = (SELECT max(snapshot_date) FROM wide)
"""

# Without a run date: the latest day with wide rows.
AS_OF_DAY_SQL = LATEST_DAY_SQL

# Every wide row of the five heroes with the highest mean win.
TOP_N_SEMI_JOIN_SQL = WIDE_CTE + f"""
SELECT {_WIDE_SELECT} FROM wide WHERE hero IN (
  SELECT hero FROM wide WHERE hero IS NOT NULL GROUP BY hero
  ORDER BY sum(win_h) * 1.0 / count(win_h) DESC NULLS LAST, hero LIMIT 5)
"""

# Hero slugs: lower case, space to dash, colon and dot removed.
SLUGIFY_SQL = "SELECT hero_id, hero, translate(lower(hero), ' :.', '-') AS slug FROM dim_hero"

# Hero match keys: accents stripped, only ASCII letters and digits, lower case.
MATCH_KEY_SQL = """
SELECT hero_id, hero, lower(regexp_replace(strip_accents(hero), '[^A-Za-z0-9]', '', 'g')) AS match_key
FROM dim_hero
"""

# Rates with missing or not-a-number values as 0.
COERCE_TYPES_SQL = """
SELECT seq, snapshot_date,
       coalesce(CASE WHEN isnan(win_rate) THEN 0 ELSE win_rate END, 0) AS win_rate,
       coalesce(CASE WHEN isnan(pick_rate) THEN 0 ELSE pick_rate END, 0) AS pick_rate
FROM raw_observations
"""

# Calendar rows with the Saturday/Sunday flag and period label.
WEEKEND_FLAG_SQL = """
SELECT time_id, snapshot_date, dayofweek(snapshot_date) IN (0, 6) AS is_weekend,
       CASE WHEN dayofweek(snapshot_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS period
FROM dim_time
"""

# Landing instants as dates in the business time zone.
BUSINESS_DATE_SQL = f"""
SELECT seq, landed_at, CAST(timezone('{BUSINESS_ZONE}', landed_at) AS DATE) AS landed_date
FROM raw_observations
"""

# Radar scores from the exact hero means.
RESCALE_CLAMP_SQL = WIDE_CTE + """
, m AS (SELECT hero, sum(win_h) * 1.0 / count(win_h) / 100 AS w, sum(pick_h) * 1.0 / count(pick_h) / 100 AS p
        FROM wide WHERE hero IS NOT NULL GROUP BY hero)
SELECT hero, least(100.0, greatest(0.0, (w - 40.0) / 20.0 * 100.0)) AS win_score,
       least(100.0, greatest(0.0, (p - 0.0) / 25.0 * 100.0)) AS pick_score
FROM m
"""

# Facts with hero, role, platform and date under ranking names.
STAR_JOIN_RANKINGS_SQL = """
SELECT h.hero AS hero_name, h.role AS hero_role, c.platform AS platform_name, d.snapshot_date AS day,
       f.win_rate AS win, f.pick_rate AS pick
FROM fact_rates f JOIN dim_hero h ON f.hero_id = h.hero_id
JOIN dim_context c ON f.context_id = c.context_id JOIN dim_time d ON f.time_id = d.time_id
"""

# Normalised raw rows with a slug and both rates.
DROP_INCOMPLETE_SQL = CLEAN_CTE + """
SELECT seq, batch_id, landed_at, snapshot_date, slug, platform, region, queue, tier, win_rate, pick_rate
FROM n WHERE slug IS NOT NULL AND slug <> '' AND win_rate IS NOT NULL AND pick_rate IS NOT NULL
"""

# Raw rows whose rates are both finite numbers in [0, 100].
KEEP_IN_RANGE_SQL = """
SELECT * FROM raw_observations
WHERE win_rate BETWEEN 0 AND 100 AND pick_rate BETWEEN 0 AND 100
  AND NOT isnan(win_rate) AND NOT isnan(pick_rate)
"""

# Squashed text columns of every raw row.
SQUASH_WHITESPACE_SQL = f"""
SELECT seq, batch_id, {squash_sql('slug')} AS slug, {squash_sql('platform')} AS platform,
       {squash_sql('region')} AS region
FROM raw_observations
"""

# Cleaned observations matched to roster heroes, contexts by (platform, tier, queue) and every
# scenario of their region.
FAN_OUT_OBSERVATIONS_SQL = CLEAN_CTE + """
, ro AS (SELECT hero, translate(lower(hero), ' :.', '-') AS slug FROM roster),
mq AS (SELECT * FROM (VALUES ('Quick Play', 0), ('Competitive', 1)) v(game_mode, queue)),
ctx AS (SELECT c.context_id, c.platform, c.tier, mq.queue FROM dim_context c JOIN mq USING (game_mode))
SELECT cl.snapshot_date, ro.hero, ctx.context_id, s.scenario_id, cl.win_rate, cl.pick_rate
FROM clean cl JOIN ro ON cl.slug = ro.slug
JOIN ctx ON cl.platform = ctx.platform AND cl.tier = ctx.tier AND cl.queue = ctx.queue
JOIN dim_scenario s ON cl.region = s.region
"""
