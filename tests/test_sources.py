"""Table readers and parameterised SQL over the warehouse."""

from __future__ import annotations

import pytest

from statline.sources.tables import SCHEMAS, read_table, sql_with_params


def test_declared_schemas_match_the_files(spark, data_dir):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, f"{data_dir}/sf0.001", name)
        inferred = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").schema
        assert [f.name for f in df.schema.fields] == [f.name for f in inferred.fields]
        assert [f.dataType for f in schema.fields] == [f.dataType for f in inferred.fields], name


def test_parameterised_sql_binds_values(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = sql_with_params(spark, root, "SELECT hero, role FROM dim_hero WHERE lower(role) = lower(:role)",
                         {"role": "TANK"}, tables=["dim_hero"])
    rows = df.collect()
    assert rows and all(r.role == "tank" for r in rows)
    # A value that looks like SQL stays a value.
    none = sql_with_params(spark, root, "SELECT hero FROM dim_hero WHERE hero = :h",
                           {"h": "x' OR '1'='1"}, tables=["dim_hero"])
    assert none.count() == 0


def test_partitioned_jdbc_read_needs_bounds(spark):
    from statline.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", "t", partition_column="id")


def test_reading_stored_facts_leaves_declared_schema_alone(spark, tmp_path, data_dir):
    from statline.sources.sinks import append_facts, read_facts
    from statline.sources.tables import SCHEMAS, read_table

    before = SCHEMAS["fact_rates"].fieldNames()
    facts = read_table(spark, f"{data_dir}/sf0.001", "fact_rates")
    dated = facts.join(read_table(spark, f"{data_dir}/sf0.001", "dim_time")
                       .select("time_id", "snapshot_date"), "time_id")
    append_facts(dated, str(tmp_path))
    stored = read_facts(spark, str(tmp_path))
    assert stored.count() == dated.count()
    assert SCHEMAS["fact_rates"].fieldNames() == before
    assert "snapshot_date" not in read_table(spark, f"{data_dir}/sf0.001", "fact_rates").columns
