"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change adds a text (sign 1) or takes one away (sign -1); a revised text is one of each. Each batch of
changes is counted once and added to a ledger as a few rows of differences, so totals never need the
texts again. Committing a batch anew changes nothing, also after a commit that broke off halfway.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.words import saved

#: How texts are split before tokens are looked up; belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "version"]
LEDGER = "source string, lang string, version string, documents long, tokens long, batch string, attempt string, rows long"


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(texts: DataFrame, keep: str = "doc_id", vocabulary: str | None = None) -> DataFrame:
    """The tokens of each text: ``keep`` (an integer column), ``source``, ``lang``, ``version`` and ``tokens``.

    ``vocabulary`` is a file of ranks, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR
    names; its name without the ending is the version. Null texts have no tokens. The result holds no
    texts, so it is cheap to join.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = load_ranks(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            tokens = pa.array([len(encoding.encode_ordinary(text.as_py() or "")) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[keep], batch["source"], batch["lang"], tokens], [keep, "source", "lang", "tokens"])

    rows = texts.select(F.col(keep).cast("long").alias(keep), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text")
    version = os.path.basename(path).rsplit(".", 1)[0]
    return rows.mapInArrow(count, f"{keep} long, source string, lang string, tokens long").withColumn("version", F.lit(version))


def differences(counted: DataFrame) -> DataFrame:
    """Counted texts with a ``sign`` (1 or -1), summed by source, language and version; a null sign changes nothing."""
    return counted.where("sign is not null").groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("tokens") * F.col("sign")).alias("tokens"))


def count_changes(changes: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Differences of documents and tokens by source, language and tokenizer version.

    ``changes`` has ``sign`` (1 or -1), ``source``, ``lang`` and ``text``. Null texts count as documents; a
    null source or language is a group of its own.
    """
    return differences(count_tokens(changes.where("sign is not null"), "sign", vocabulary))


def _committed(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows, for each batch those of one attempt that was written to its end."""
    try:
        rows = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)
    whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("found"), F.max("rows").alias("rows")).where("found = rows")
    return rows.join(whole.groupBy("batch").agg(F.min("attempt").alias("attempt")), ["batch", "attempt"], "left_semi")


def commit_batch(ledger: str, batch: str, differences: DataFrame) -> None:
    """Add a batch's differences to the ledger, a folder that all executors share, unless it has the batch already."""
    if _committed(differences.sparkSession, ledger).where(F.col("batch") == batch).limit(1).count():
        return
    found = saved(differences.select(*KEYS, "documents", "tokens"))
    attempt = {"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "rows": F.lit(found.count()).cast("long")}
    found.withColumns(attempt).write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; groups whose changes cancel out are left out."""
    found = _committed(spark, ledger).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return found.where("documents <> 0 or tokens <> 0")
