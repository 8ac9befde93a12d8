"""Declared schemas of the warehouse and landing tables, and their readers.

Tables live as Parquet under one root folder, ``<root>/<name>.parquet``
(a file or a folder of part files). Reading with a declared schema skips
footer-based inference, which matters when a table has many thousands of
files, and pins the types every operator expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATE = T.DecimalType(5, 2)

SCHEMAS: dict[str, T.StructType] = {
    "raw_observations": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("slug", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("queue", T.IntegerType()),
        T.StructField("tier", T.StringType()),
        T.StructField("win_rate", T.DoubleType()),
        T.StructField("pick_rate", T.DoubleType()),
    ]),
    "rate_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("queue", T.IntegerType()),
        T.StructField("tier", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
    "roster_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "roster": T.StructType([
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("hero", T.StringType()),
        T.StructField("role", T.StringType()),
    ]),
    "hero_baselines": T.StructType([
        T.StructField("hero", T.StringType()),
        T.StructField("win_rate", RATE),
        T.StructField("pick_rate", RATE),
    ]),
    "rate_adjustments": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("hero", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("map_name", T.StringType()),
        T.StructField("game_mode", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("win_delta", T.DecimalType(4, 1)),
        T.StructField("pick_delta", T.DecimalType(4, 1)),
    ]),
    "patches": T.StructType([
        T.StructField("patch_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("released_on", T.DateType()),
    ]),
    "dim_hero": T.StructType([
        T.StructField("hero_id", T.LongType()),
        T.StructField("hero", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("difficulty", T.StringType()),
    ]),
    "dim_context": T.StructType([
        T.StructField("context_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("game_mode", T.StringType()),
        T.StructField("tier", T.StringType()),
    ]),
    "dim_scenario": T.StructType([
        T.StructField("scenario_id", T.LongType()),
        T.StructField("map_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]),
    "dim_time": T.StructType([
        T.StructField("time_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("snapshot_time", T.StringType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]),
    "fact_rates": T.StructType([
        T.StructField("hero_id", T.LongType()),
        T.StructField("context_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("win_rate", RATE),
        T.StructField("pick_rate", RATE),
    ]),
    "fact_combat": T.StructType([
        T.StructField("hero_id", T.LongType()),
        T.StructField("context_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("eliminations_avg", T.DoubleType()),
        T.StructField("deaths_avg", T.DoubleType()),
        T.StructField("damage_avg", T.DoubleType()),
        T.StructField("healing_avg", T.DoubleType()),
    ]),
}

# Fact tables written by this library are partitioned by this column.
FACT_PARTITION = "snapshot_date"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    A fact table written by this library carries ``snapshot_date`` as a
    partition folder; partition discovery adds it after the declared columns,
    so date filters prune whole folders.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def sql_with_params(spark: SparkSession, root: str, text: str, args: dict | None = None,
                    tables: list[str] | None = None) -> DataFrame:
    """Run SQL over the warehouse with bound parameters (``:name`` markers).

    Each named table is registered as a temporary view of the same name, so
    user text never needs paths and values are never spliced into the text.
    """
    for name in tables or list(SCHEMAS):
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
