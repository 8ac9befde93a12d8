"""Relational stores: partitioned reads and report refresh over JDBC.

Reads split on a numeric or date column into ``num_partitions`` range
queries, so a large table is fetched by many tasks in parallel instead of
one connection. A report refresh truncates the target table and inserts the
new rows, keeping the table's definition and grants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | str | None = None,
              upper: int | str | None = None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) from a relational store."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def refresh_jdbc_report(df: DataFrame, url: str, table: str, properties: dict | None = None,
                        batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Replace a report table's rows (truncate, then insert in batches)."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("truncate", "true")
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
