"""Decontamination, mixing, shards and the pipeline on small made-up tables."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statline.llm import decontaminate as D
from statline.llm.mixing import mix
from statline.llm.sharding import plan, propagate, shard_documents
from tests.llm.helpers import edited, prose, words


def distance(item, text):
    """The least number of edits between the item and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(new[j] + 1, row[j + 1] + 1, row[j] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_equals_the_full_table():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, text = (rng.integers(0, 6, rng.integers(1, n)).astype(np.uint64) for n in (90, 120))
        assert D.edit_distance(item, text) == distance(item.tolist(), text.tolist())


def test_items_are_found_with_up_to_a_fifth_of_their_words_changed(spark):
    items = [(i, prose(500 + i, 15 + 3 * i)) for i in range(12)] + [(90, None), (91, "too short"), (0, prose(500, 15))]
    docs = [(i, prose(i, 30 * i)) for i in range(30)]
    for i, text in items[:12]:
        n = len(text.split())
        for k, edits in enumerate((0, 1, n // 5)):
            docs.append((100 + 10 * i + k, f"{prose(i, 40)}\n{edited(text, k, edits).upper()} {prose(i + 50, 40)}"))
    docs += [(900, None), (901, ""), (902, "one")]
    expected = {(d, i) for d, text in docs for i, item in items if len(words(item)) >= 5 and distance(words(item), words(text)) <= len(words(item)) // 5}
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, searched int")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in D.find_items(df, table).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected) and len(expected) >= 36
    left = D.without_items(df, table)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in found}
    assert D.find_items(df, table.limit(0)).count() == 0 and D.find_items(df.limit(0), table).count() == 0


def test_long_items_are_found_as_often_as_short_ones():
    rng, item = np.random.default_rng(6), prose(1, 1000).split()
    texts = []
    for _ in range(100):
        text = list(item)
        for _ in range(200):
            at, kind = rng.integers(len(text)), rng.integers(3)
            text[at:at + int(kind < 2)] = [f"new{rng.integers(10**6)}"] * int(kind > 0)
        texts.append(" ".join(text))
    assert len(D.Matcher([1], [" ".join(item)], 0.2, 0.99, 0).find(pa.array(texts))) >= 95


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 80), ("big", "big", "big", "mid", None)[i % 5], i) for i in range(1500)] + [(5000, None, "mid", 0), (5001, "", "void", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    weights = spark.createDataFrame([("big", 1.0), ("mid", 1.0), (None, 2.0), ("void", 1.0), ("absent", 3.0)], "source string, weight double")
    first = mix(df, weights, share=1.2, most=2).select("document.*", F.col("copies"), F.col("target"), F.col("source_size")).collect()
    again = mix(df.repartition(5), weights, share=1.2, most=2).select("document.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in first} == {r.doc_id: r.copies for r in again}
    sizes, taken, target = Counter(), Counter(), {}
    for r in first:
        sizes[r.source] += len(words(r.text))
        taken[r.source] += len(words(r.text)) * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    budget = 1.2 * sum(sizes.values())
    weight = {"big": 1, "mid": 1, None: 2, "void": 1}
    level = max(target[s] / weight[s] for s in target)
    assert sum(target.values()) == pytest.approx(budget) and target[None] == 2 * sizes[None]
    assert all(target[s] == pytest.approx(min(2 * sizes[s], level * weight[s])) for s in target)
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    assert mix(df.limit(0), weights).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i}") for i in range(700)] + [(1000 + i, f"copy {i // 4}") for i in range(160)] + [(2000 + i, "hot") for i in range(400)]
    rows += [(3000, None), (3001, ""), (3002, None), (5, "text 5"), (None, "text 6")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = dict(rows[:-2])
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in got if r.doc_id in texts)
    where = defaultdict(set)
    for r in got:
        if r.doc_id and 1000 <= r.doc_id < 1160:
            where[texts[r.doc_id]].add(r.shard)
    assert len(where) == 40 and all(len(s) == 1 for s in where.values())
    assert len({r.shard for r in got if r.doc_id in (3000, 3001, 3002)}) == 1
    few = shard_documents(spark.createDataFrame(rows[:3], "doc_id long, text string"), shards=7).collect()
    assert sorted(r.slot for r in few) == [0, 0, 0]
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), shards=7).count() == 0


def test_shards_keep_a_table_of_copies_together(spark):
    rows = [(i, f"copy {i // 10}") for i in range(2400)] + [(3000 + i, f"text {i}") for i in range(100)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    where = defaultdict(set)
    for r in got:
        where[rows[r.doc_id][1] if r.doc_id < 2400 else r.doc_id].add(r.shard)
    assert len(got) == 2500 and all(len(s) == 1 for s in where.values())
    assert set(Counter(r.shard for r in got).values()) == {357, 358}


def test_rounds_reduce_cut_links(spark):
    """Groups begin scattered; every round brings more of them together, and no shard gets more than its room."""
    rng = np.random.default_rng(5)
    sizes = [int(n) for n in rng.integers(2, 9, 400)]
    groups = [(i, n, [int(x) for x in rng.multinomial(n, [1 / 6] * 6)]) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(groups, "link long, n long, held array<long>")
    room, whole = [sum(sizes) // 6 + 3] * 6, []
    for rounds in (1, 2, None):
        moved, left, after = propagate(table, room, 2, rounds)
        held = Counter()
        for r in moved.collect():
            held[r.shard] += r.n
        assert [free - held[s] for s, free in enumerate(room)] == after and min(after) >= 0
        assert sorted(r.link for r in moved.collect() + left.collect()) == list(range(400))
        whole.append(moved.count())
    assert 200 < whole[0] < whole[1] <= whole[2] and whole[2] >= 395
    first = {r.link: r.shard for r in propagate(table, [10 ** 6] * 6, 1)[0].collect()}
    assert all(held[first[i]] == max(held) for i, _, held in groups)


def test_groups_are_cut_only_if_no_shard_has_room():
    assert plan([(3, 2), (2, 3)], [6, 6], spread=False)[1] == 0
    rng = np.random.default_rng(4)
    for _ in range(300):
        sizes = [(int(n), int(rng.integers(1, 9))) for n in rng.choice(np.arange(2, 40), 5, replace=False)]
        every = sum(n * groups for n, groups in sizes) + int(rng.integers(0, 60))
        room = [every // 5 + (s < every % 5) for s in range(5)]
        for spread in (True, False):
            held, seen = [0] * 5, Counter()
            for size, first, last, pieces in plan(sizes, room, spread)[0]:
                seen[size] += last - first
                for (end, shard), start in zip(pieces, [0, *[e for e, _ in pieces]]):
                    held[shard] += (end - start) * (last - first)
            assert seen == dict(sizes) and all(h <= r for h, r in zip(held, room))


def test_pipeline_keeps_clean_documents_once_per_group(spark, tmp_path):
    clean = [(i, prose(i, 120), "en", "ab"[i % 2], 0) for i in range(40)]
    item = prose(999, 30)
    bad = [(100, "short", "en", "a", 0), (101, None, None, None, None), (102, clean[1][1], "en", "a", 0), (103, edited(clean[2][1], 1, 1), "en", "b", 0), (104, f"{prose(77, 90)} {item}", "en", "a", 0)]
    spark.createDataFrame(clean + bad, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in docs.collect()) == list(range(40))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(range(40))


def test_near_copies_with_missing_and_repeated_ids(spark):
    a, b, c, d, e = (prose(i, 120) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (8, d), (8, e), (None, e)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_copies(spark, df, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, a), (None, b), (7, c), (8, d), (8, e)], key=str)
