"""From raw documents to a sharded training corpus.

Bad documents go first, then near copies, then those that hold benchmark passages. What is left is mixed by
source and dealt into shards. Each stage is written as Parquet, so a run can go on after the last one that
ended, and the next stage reads what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.decontaminate import without_items
from statline.llm.mixing import mix
from statline.llm.near_duplicates import near_duplicates
from statline.llm.quality_rules import filter_documents
from statline.llm.queries import read, turn_weights
from statline.llm.sharding import shard_documents
from statline.llm.words import unused
from statline.session import scratch_root


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return filter_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id, or any if none has an id."""
    # Ids can be missing or repeated, so rows get keys of their own; these are written, since they could change if computed again.
    key, folder = unused("row", docs), scratch_root(spark, "rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicates(rows, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.col(key).alias("key")))
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias(key))
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, read(spark, sf_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: up to twice, or not at all."""
    mixed = mix(docs, turn_weights(docs), share=1.5, most=2)
    return mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes: its shard and its slot there."""
    return shard_documents(docs, shards=24)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark items", benchmark),
    ("mixture", mixture),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared folder and read again."""
    docs, folder = read(spark, sf_dir, "documents"), scratch_root(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
