"""Cleaning rules on rows the test builds, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from statline.operators import cleaning as C
from statline.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def raw(spark, rows):
    base = [(seq, 1, "2025-01-01 10:00:00", "2025-01-01", slug, "PC", region, 0, "All", w, p)
            for seq, slug, region, w, p in rows]
    df = spark.createDataFrame(base, "seq long, batch_id long, t string, d string, slug string, "
                                     "platform string, region string, queue int, tier string, "
                                     "win_rate double, pick_rate double")
    df = (df.withColumn("landed_at", F.to_timestamp("t")).withColumn("snapshot_date", F.to_date("d"))
          .drop("t", "d"))
    return df.select([f.name for f in SCHEMAS["raw_observations"].fields])


ROWS = [
    (1, " ana ", "Asia", 50.0, 5.0),      # kept after squashing
    (2, "ana", "Asia", 51.0, 5.0),            # duplicate of seq 1 after squashing
    (2, "ana", "Asia", 51.0, 5.0),            # exact re-delivery
    (3, None, "Asia", 50.0, 5.0),             # missing slug
    (4, " \t", "Asia", 50.0, 5.0),            # blank slug
    (5, "bo", "Asia", None, 5.0),             # missing rate
    (6, "bo", "Asia", NAN, 5.0),              # out of range
    (7, "bo", "Asia", INF, 5.0),
    (8, "bo", "Asia", -1.0, 5.0),
    (9, "bo", "Asia", 50.0, 100.01),
    (10, "bo", "Asia", 100.0, 0.0),           # kept (bounds are inclusive)
    (11, "cy", None, 49.995, 1.005),          # null region passes; rounds half up
    (12, "cy", "", 40.0, 1.0),                # empty region is a value of its own
    (13, "cy", None, 10.0, 1.0),              # same key as seq 11 (null equals null)
]


def test_clean_keeps_first_valid_per_key(spark):
    out = {r.seq: r for r in C.clean_observations(raw(spark, ROWS)).collect()}
    assert sorted(out) == [1, 10, 11, 12]
    assert out[1].slug == "ana" and float(out[1].win_rate) == 50.0
    assert float(out[11].win_rate) == 50.0 and float(out[11].pick_rate) == 1.01


def test_audit_counts_every_row_once(spark):
    df = raw(spark, ROWS)
    got = {r.reason: r.rows for r in C.cleaning_audit(df).collect()}
    assert got == {"kept": 4, "duplicate": 3, "missing_slug": 2, "missing_rate": 1,
                   "out_of_range": 4, "total": 14}
    assert sum(v for k, v in got.items() if k != "total") == got["total"]
    assert C.rejected_rows(df).count() + C.clean_observations(df).count() + got["duplicate"] == 14


def test_cleaning_is_idempotent_and_partition_independent(spark):
    df = raw(spark, ROWS)
    once = sorted(tuple(r) for r in C.clean_observations(df).collect())
    again = C.clean_observations(
        C.clean_observations(df).withColumn("batch_id", F.lit(1))
        .withColumn("landed_at", F.current_timestamp())
        .withColumn("win_rate", F.col("win_rate").cast("double"))
        .withColumn("pick_rate", F.col("pick_rate").cast("double"))
        .select([f.name for f in SCHEMAS["raw_observations"].fields]))
    assert sorted(tuple(r) for r in again.collect()) == once
    spread = C.clean_observations(df.repartition(7))
    assert sorted(tuple(r) for r in spread.collect()) == once


def test_the_audit_reads_the_table_once(spark, data_dir):
    from statline.plans import ingest

    audit = ingest.cleaning_audit(spark, f"{data_dir}/sf0.001")
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_cleaning_keeps_a_record(spark, data_dir, tmp_path):
    from statline.plans import ingest

    kept = ingest.clean_observations(spark, f"{data_dir}/odd", str(tmp_path)).count()
    record = spark.read.parquet(f"{tmp_path}/cleaning_runs.parquet").first()
    rejected = spark.read.parquet(f"{tmp_path}/quarantine.parquet")
    audit = {r.reason: r.rows for r in ingest.cleaning_audit(spark, f"{data_dir}/odd").collect()}
    assert (record.rows_in, record.kept, record.dropped) == (audit["total"], kept, audit["total"] - kept)
    assert rejected.where("reject_reason is null").count() == 0 and rejected.count() == sum(audit[r] for r in ("missing_slug", "missing_rate", "out_of_range") if r in audit)
