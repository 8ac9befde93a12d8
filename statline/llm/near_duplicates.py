"""Near-duplicate documents by bottom-k sketches of their word sequences.

One hash function orders all word sequences (shingles). The k smallest of a document are its sketch.
Inverted lists of the sketches' values bring together documents that may be alike; the sketch of a
pair's union estimates their similarity, and the full sets decide.

Equal sets are one class from the start, so copies cost nothing more. A pair that is alike enough
shares at least ``_least_shared`` of its sketch values, so each document enters only the lists of its
rarest values: two such documents still meet, while sequences that many texts share bring nobody
together. Lists with the same first document are merged. Large ones are cut into blocks, and each block is
compared with itself and the first document in a task of its own. What the first document is linked with is
connected by it, so only the rest is compared with the other blocks, too. Tasks report a spanning forest, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.components import connected_components
from statline.llm.words import distinct, mix, portions, saved, shingles, words

#: Values in a sketch that makes inverted lists, and in one that estimates a similarity.
LISTED, ESTIMATED = 32, 64
#: Documents of a block.
BLOCK = 1000


def _least_shared(percent: int, k: int) -> int:
    """Sketches of k values share fewer only with a chance of about one in a million."""
    share = 2 * percent / (100 + percent)
    return max(1, math.floor(k * share - 6 * math.sqrt(k * share * (1 - share))))


def _sets(size: int, whole: bool):
    """For each document its key (a hash of its whole set), the set's size, and the set or its sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = words(batch["text"])
            sets = [shingles(found.of(i), size) for i in range(len(batch))]
            keys = [int(mix(s * np.uint64(2) + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            kept = [(s if whole else s[:LISTED]).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), values], ["doc", "key", "size", "set"])
    return run


def _estimates(sketches: np.ndarray, one: np.ndarray, none: int) -> np.ndarray:
    """The estimated similarity of each sketch to one: the share of common values among the smallest of the union."""
    at = np.searchsorted(one, sketches)
    common = (one[np.minimum(at, len(one) - 1)] == sketches) & (sketches != none)
    before = np.cumsum(common, axis=1) - common
    k = np.minimum(ESTIMATED, (sketches != none).sum(axis=1) + (one != none).sum() - common.sum(axis=1))
    rank = np.arange(sketches.shape[1]) + at - before
    return (common & (rank < k[:, None])).sum(axis=1) / k


def forest(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar documents that connect all that similar pairs connect."""
    lengths = np.array([len(s) for s in sets])
    # Unsigned, as the sets are sorted: a sketch's codes must be in order, too.
    values, codes = np.unique(np.concatenate(sets).view(np.uint64), return_inverse=True)
    none = len(values)
    starts = np.cumsum([0, *lengths[:-1]])
    sketches = np.full((len(sets), ESTIMATED), none)
    for i, (at, n) in enumerate(zip(starts, np.minimum(lengths, ESTIMATED))):
        sketches[i, :n] = codes[at:at + n]
    least = percent / 100 - 5 * math.sqrt(percent * (100 - percent) / 1e4 / ESTIMATED)
    left, links, waiting = np.arange(len(docs)), [], []
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        one = waiting.pop()
        size = lengths[one]
        near = left[(100 * np.minimum(lengths[left], size) >= percent * np.maximum(lengths[left], size))]
        if len(near):
            near = near[_estimates(sketches[near], sketches[one], none) >= least]
        own, linked = np.zeros(none, bool), []
        own[codes[starts[one]:starts[one] + size]] = True
        for other in near:
            common = int(own[codes[starts[other]:starts[other] + lengths[other]]].sum())
            if 100 * common >= percent * (size + lengths[other] - common):
                linked.append(other)
        links += [(int(docs[one]), int(docs[x])) for x in linked]
        waiting += linked
        left = left[~np.isin(left, linked)] if linked else left
    return links


def _compare(percent: int):
    def run(group: pa.Table) -> pa.Table:
        docs, first = np.unique(group["doc"].to_numpy(), return_index=True)
        column = group["set"].combine_chunks()
        links = forest(docs, [column[int(i)].values.to_numpy() for i in first], percent)
        a, b = (pa.array([link[k] for link in links], pa.int64()) for k in (0, 1))
        return pa.table({"first": pa.repeat(group["first"][0], len(links)), "a": a, "b": b})
    return run


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of ``shingle``-word sequences have a Jaccard similarity of at
    least ``percent`` / 100; groups are what links connect. Returns ``doc_id``, ``n_shingles`` (the size
    of the document's set), ``component_id`` (the least id in its group) and ``kept`` (true for the
    document that has this id). Each row of the input gives one row, repeated rows too. A null or empty
    text is linked with nothing; a text of fewer words is one sequence. A row whose id is null can belong
    to a group, but is never the one kept, unless its whole group has no id. Ids are integers.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    schema = "doc long, key long, size long, set array<long>"
    sketched = saved(docs.mapInArrow(_sets(shingle, whole=False), schema))
    classes = sketched.where("size > 0").groupBy("key", "size").agg(F.min("doc").alias("doc"), F.min_by("set", "doc").alias("set")).where("doc is not null")

    shared = _least_shared(percent, LISTED)
    values = classes.select("doc", F.size("set").alias("n"), F.explode("set").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    # A document's rarest values come first; those that no other sketch has take up places, too.
    places = F.col("n") - F.greatest(F.lit(1), F.floor(F.col("n") * shared / LISTED)) + 1 - (F.col("n") - F.size("values"))
    lists = saved(values.join(common, "value").groupBy("doc", "n").agg(F.array_sort(F.collect_list(F.struct("docs", "value"))).alias("values"))
                  .where(places > 0).select("doc", F.explode(F.slice("values", 1, places.cast("int"))).alias("x")).select("doc", "x.value"))
    firsts = lists.groupBy("value").agg(F.min("doc").alias("first"), F.count("*").alias("docs")).where("docs > 1")
    groups = lists.join(firsts, "value").select("first", "doc").distinct()
    sizes = groups.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("docs")).where("docs > 1").drop("docs")
    groups = saved(groups.join(sizes, "first").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")))

    def compared(members: DataFrame) -> DataFrame:
        """Links within each block of ``members``, by full sets."""
        wanted = members.select("doc").distinct().join(classes.select("doc", "key"), "doc")
        full = docs.join(wanted.select("doc"), "doc", "left_semi").mapInArrow(_sets(shingle, whole=True), schema).join(wanted, ["doc", "key"], "left_semi")
        return saved(members.join(full.select("doc", "set"), "doc").groupBy("first", "block").applyInArrow(_compare(percent), "first long, a long, b long"))

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    leaders = groups.where("blocks > 1 and doc = first").select("first", "doc", every_block)
    links = compared(groups.select("first", "doc", "block").union(leaders).distinct())
    # The first document has the least number, so a task starts from it and links it with all that are like it.
    settled = links.where("a = first").select("first", F.col("b").alias("doc"))
    rest = saved(groups.where("blocks > 1 and doc != first").join(settled, ["first", "doc"], "left_anti"))
    if not rest.isEmpty():
        others = groups.join(rest.select("first").distinct(), "first", "left_semi").select("first", "doc", "block")
        links = links.unionByName(compared(others.union(rest.select("first", "doc", every_block)).distinct()))
    reached = connected_components(links.select("a", "b")).withColumnRenamed("node", "doc")
    members = classes.select("key", "size", "doc").join(reached, "doc", "left").select("key", "size", F.coalesce("component", "doc").alias("component"))
    found = sketched.select("doc", "key", "size").join(members, ["key", "size"], "left")
    group = F.coalesce("component", "doc")
    return found.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), group.alias("component_id"), group.eqNullSafe(F.col("doc")).alias("kept"))
