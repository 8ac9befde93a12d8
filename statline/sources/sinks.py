"""Writers: report refresh, fact append and partition upsert, JSON export.

All writes go to folders under a caller-given root. A report replaces its
table entirely; facts are partitioned by ``snapshot_date`` and sorted by
hero within files so date predicates prune folders and hero predicates skip
row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.sources.tables import FACT_PARTITION, SCHEMAS, table_path


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the report table ``name`` under ``root`` with ``df``; return the stored rows."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return _read_back(df, path)


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a whole table (for example a new dimension) and return it as stored."""
    return refresh_report(df, root, name)


def _by_date(df: DataFrame) -> DataFrame:
    """Range-partition on (date, hero) and sort within tasks.

    Range boundaries come from a sample, so a very large day is split over
    several writer tasks (several files in its folder) instead of landing
    whole in one; files stay sorted by hero for row-group skipping.
    """
    sort = [c for c in (FACT_PARTITION, "hero_id", "hero", "slug") if c in df.columns]
    return df.repartitionByRange(*sort).sortWithinPartitions(*sort)


def append_facts(df: DataFrame, root: str, name: str = "fact_rates") -> None:
    """Append fact rows into date partitions, hero-sorted within each file."""
    (_by_date(df).write.mode("append").partitionBy(FACT_PARTITION)
     .parquet(table_path(root, name)))


def overwrite_fact_partitions(df: DataFrame, root: str, name: str = "fact_rates") -> None:
    """Replace exactly the date partitions present in ``df`` (dynamic overwrite)."""
    (_by_date(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FACT_PARTITION).parquet(table_path(root, name)))


def read_facts(spark, root: str, name: str = "fact_rates") -> DataFrame:
    """A date-partitioned fact written by this library."""
    # A new schema: ``StructType.add`` would change the shared declared schema in place.
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField(FACT_PARTITION, T.DateType())])
    return spark.read.schema(schema).parquet(table_path(root, name))


def to_json_records(df: DataFrame, keep: list[str], record: str = "record") -> DataFrame:
    """Each row as one JSON object with null fields kept; ``keep`` columns stay beside it."""
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*keep, body.alias(record))


def export_json_lines(records: DataFrame, path: str, record: str = "record") -> None:
    """Write the JSON text column as a JSON-lines folder (one object per line)."""
    records.select(record).write.mode("overwrite").text(path)
