"""The operators over whole tables, each with the columns that its users read.

Every function takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.chat_format import format_turns, join_turns, learned_text, read_turns
from statline.llm.decontaminate import find_items
from statline.llm.manifest import manifest
from statline.llm.mixing import mix
from statline.llm.near_duplicates import near_duplicates
from statline.llm.personal_data import find_personal_data
from statline.llm.quality_rules import REPETITIVE, TOO_SHORT, cascade, judge_documents
from statline.llm.recurrent_lm import score_documents
from statline.llm.sharding import shard_documents
from statline.llm.similar_vectors import similar_vectors
from statline.llm.token_counts import commit_batch, count_tokens, differences, totals
from statline.llm.url_filter import judge_urls
from statline.llm.whitening import whiten
from statline.llm.words import saved
from statline.session import scratch_root


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def turn_weights(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in the order of their names with null last, these weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = documents.select("source").distinct()
    return sources.select("source", F.get(F.lit(list(weights)), turn % len(weights)).alias("weight"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word sequences."""
    return near_duplicates(read(spark, root, "documents"), shingle=3, percent=85)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return similar_vectors(read(spark, root, "embeddings"), cosine=0.93)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along the four components of the largest variance."""
    return whiten(read(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def document_proofs(documents: DataFrame, found: Column) -> DataFrame:
    """Whether each document, by its digest as found now, still belongs to the root over all documents."""
    beside = F.array_join(F.transform("beside", lambda level: F.concat(level["before"], level["after"])), "")
    folded = F.element_at("version", -1)
    return manifest(documents, found).select("doc_id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts that describe each text, whether it fails the two basic rules, and whether all rules keep it."""
    found = judge_documents(read(spark, root, "documents"))
    failed = cascade((TOO_SHORT, REPETITIVE), {name: F.col(name) for name in ("n_words", "n_repeat_words")})
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~failed).alias("base_failed"), "kept", "n_lines")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn, by name."""
    documents = read(spark, root, "documents")
    mixed = mix(documents, turn_weights(documents), share=1.5, most=2)
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards of equal counts, equal texts together."""
    found = shard_documents(read(spark, root, "documents"), shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item with at most a fifth of its words changed."""
    return find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read(spark, root, "documents"))


def training_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token totals after all documents were added and those labelled toxic taken away again."""
    documents, ledger = read(spark, root, "documents"), scratch_root(spark, "tokens")
    toxic = read(spark, root, "labels").where("toxic = 1").select("doc_id").distinct()
    counted = saved(count_tokens(documents))
    commit_batch(ledger, "added", differences(counted.withColumn("sign", F.lit(1).cast("long"))))
    commit_batch(ledger, "toxic", differences(counted.join(toxic, "doc_id", "left_semi").withColumn("sign", F.lit(-1).cast("long"))))
    return totals(spark, ledger)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations: all turns, and the text to be learned."""
    joined = join_turns(format_turns(conversations)).select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return joined.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
                         F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                         F.length("formatted").cast("long").alias("formatted_chars"), "allowed")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by its likeness to URLs that have one."""
    return judge_urls(read(spark, root, "pages"), allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds each document; it learns from four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    return score_documents(read(spark, root, "documents"), held_out)
