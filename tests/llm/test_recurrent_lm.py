from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from statline.llm import recurrent_lm as L
from statline.llm.words import portions
from tests.llm.helpers import prose


def test_portions_are_bounded_and_whole():
    texts = ["a" * 10, None, "", "b" * 500, "c" * 90, "d" * 10, "e"] * 3
    parts = list(portions(iter([pa.record_batch({"text": pa.array(texts).cast(pa.binary())})]), rows=4, size=100))
    assert [t for p in parts for t in p["text"].to_pylist()] == [None if t is None else t.encode() for t in texts]
    assert all(len(p) <= 4 and (len(p) == 1 or sum(len(t or b"") for t in p["text"].to_pylist()) <= 100) for p in parts)


def test_products_in_parts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 129, 1000):
        a, b, c = rng.normal(size=(n, 16)), rng.normal(size=(16, 96)), rng.normal(size=(n, 96))
        assert np.allclose(L.product(a, b), a @ b) and np.allclose(L.joint(a, c), a.T @ c)


def test_scores_do_not_depend_on_which_counts_are_at_hand(spark, monkeypatch):
    """Rare words' counts are joined; only frequent ones are sent to the driver."""
    rows = [(i, prose(i, 80)) for i in range(60)] + [(100, None), (101, ""), (102, prose(7, 60_000)), (None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.col("doc_id") % 5 == 1

    def scores():
        return sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in L.score_documents(table, held_out).collect())

    every = scores()
    monkeypatch.setattr(L, "COUNTED", 300)
    known = L.vocabulary(L.count_words(table))
    assert 100 < len(known.hashes) <= 300 and known.types > 1000
    assert scores() == every
