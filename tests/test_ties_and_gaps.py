"""Values that lie exactly on a limit, empty input, other session zones, and dimension rows without a match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from statline.functions.calendar import business_date
from statline.operators import aggregates as A
from statline.operators import enrich as EN
from statline.operators.cleaning import cleaning_audit
from statline.sources.tables import SCHEMAS


def wide(spark, rows):
    return spark.createDataFrame([(h, r, w, w) for h, r, w in rows], "hero string, role string, w string, p string").selectExpr(
        "hero", "role", "cast(w as decimal(5,2)) win_rate", "cast(p as decimal(5,2)) pick_rate")


def test_rate_on_a_fence_is_no_outlier(spark):
    rows = wide(spark, [(f"h{i}", "tank", w) for i, w in enumerate(["48.30", "50.10", "50.50", "51.30", "51.40"])])
    r = A.box_stats(rows).first()
    assert (r.lower_whisker, r.outliers) == (48.3, 0)


def test_hero_on_both_thresholds_is_not_above_them(spark):
    rows = wide(spark, [(h, "tank", w) for h in "abc" for w in ("42.66", "42.67", "42.68")])
    assert {r.quadrant for r in A.hero_quadrants(rows).collect()} == {"underpowered"}


def test_zero_means_and_no_rows_give_no_share(spark):
    assert A.role_mean_share(wide(spark, [("a", "tank", "0.00")])).first().share is None
    audit = cleaning_audit(spark.createDataFrame([], SCHEMAS["raw_observations"])).collect()
    assert [(r.reason, r.rows, r.share) for r in audit] == [("total", 0, None)]


def test_business_date_does_not_depend_on_the_session_zone(spark):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    instant = int(dt.datetime(2025, 3, 1, 2, tzinfo=dt.timezone.utc).timestamp())
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Bogota"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(spark.range(1).select(business_date(F.timestamp_seconds(F.lit(instant)), "America/Bogota").cast("string")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2025-02-28"] * 3


def test_contexts_with_an_unlisted_mode_are_filled(spark):
    roster = spark.createDataFrame([("Ana", "support")], "hero string, role string")
    base = spark.sql("select 'Ana' hero, cast(50 as decimal(5,2)) win_rate, cast(5 as decimal(5,2)) pick_rate")
    ctx = spark.createDataFrame([(1, "PC", "Arcade", "All")], "context_id long, platform string, game_mode string, tier string")
    place = spark.createDataFrame([(1, "Harbour", "Asia")], "scenario_id long, map_name string, region string")
    obs = spark.sql("select 'ana' slug, 'PC' platform, 'Asia' region, 'All' tier, 0 queue, cast(51 as decimal(5,2)) win_rate, cast(6 as decimal(5,2)) pick_rate")
    got = EN.fill_from_baseline(obs, roster, base, ctx, place, EN.mode_queue_table(spark)).collect()
    assert [(r.game_mode, float(r.win_rate), r.is_imputed) for r in got] == [("Arcade", 51.5, True)]
