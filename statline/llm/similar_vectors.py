"""Vectors that point in nearly the same direction, found by the lattice cells that they fall into.

Unit vectors are turned at random and cut into parts of eight numbers. The points of the E8 lattice divide
the space of such a part into cells. Two neighbouring parts make a table: a vector enters it under its own
pair of cells and under the nearest neighbouring pairs, so that two similar vectors meet in one of the four
tables although a border runs between them.

Vectors that meet are compared by sketches, the signs of 64 random projections. Equal sketches are one
entry, so a large group of near copies stays small there. What the sketches connect is compared in full:
exact cosines decide about every link.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.components import connected_components
from statline.llm.words import mix, saved

#: Numbers that a turned vector has, parts of eight in a table, and pairs of cells that a vector enters in each table.
WIDTH, PARTS, PROBES = 64, 2, 5
#: The size of a cell, as a share of the distance between unit vectors that are just similar enough.
CELL = 0.72
#: Vectors of a block; a task compares two blocks.
BLOCK = 2000


def shortest() -> np.ndarray:
    """The origin and the 240 shortest vectors of the E8 lattice, which lead to the neighbours of a cell."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(signs) for signs in itertools.product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array([np.zeros(8), *pairs, *halves])


NEIGHBOURS = shortest()


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates whose sum is even."""
    whole = np.rint(points)
    rest = points - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return whole


def nearest(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _cells(points: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the nearest cells to each point, and how far their centres are."""
    home = nearest(points)
    rest = points - home
    away = (rest ** 2).sum(axis=1)[:, None] - 2 * rest @ NEIGHBOURS.T + (NEIGHBOURS ** 2).sum(axis=1)
    best = np.argpartition(away, PROBES, axis=1)[:, :PROBES]
    doubled = (2 * (home[:, None] + NEIGHBOURS[best])).astype(np.int64).view(np.uint64)
    hashed = np.full(best.shape, salt, np.uint64)
    for k in range(8):
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + doubled[:, :, k])
    return hashed, np.take_along_axis(away, best, axis=1)


def table_keys(turned: np.ndarray, size: float) -> np.ndarray:
    """For each turned vector the hashed pairs of cells under which it enters each table."""
    keys = []
    for at in range(0, WIDTH, 8 * PARTS):
        hashed, away = np.zeros((len(turned), 1), np.uint64), np.zeros((len(turned), 1))
        for part in range(at, at + 8 * PARTS, 8):
            more, further = _cells(turned[:, part:part + 8] / size, part + 1)
            hashed = mix(hashed[:, :, None] * np.uint64(3) + more[:, None]).reshape(len(turned), -1)
            away = (away[:, :, None] + further[:, None]).reshape(len(turned), -1)
            best = np.argpartition(away, PROBES - 1, axis=1)[:, :PROBES]
            hashed, away = np.take_along_axis(hashed, best, axis=1), np.take_along_axis(away, best, axis=1)
        keys.append(hashed)
    return np.concatenate(keys, axis=1)


def _random_turn(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """A matrix that turns vectors and gives them ``WIDTH`` numbers, and one whose signs are their sketch.

    Up to ``WIDTH`` dimensions distances stay as they are, beyond that they do so on average.
    """
    rng = np.random.default_rng(dimensions)
    whole = max(dimensions, WIDTH)
    turn = np.linalg.qr(rng.normal(size=(whole, whole)))[0][:dimensions, :WIDTH] * math.sqrt(whole / WIDTH)
    return turn, rng.normal(size=(dimensions, 64))


def units(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs, the places of such vectors and the vectors in double precision, with length 1."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values, starts = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum([0, *lengths])
    out = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        found /= np.abs(found).max(axis=1, keepdims=True)
        out.append((rows, found / np.sqrt((found * found).sum(axis=1, keepdims=True))))
    return out


def _sketch(cosine: float):
    """For each vector its node (a sketch that differs between labels), and with ``keys`` also its table entries."""
    size = CELL * math.sqrt(2 - 2 * cosine)

    def run(keys: bool):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            turns = {}
            for batch in batches:
                labels = batch["label"].to_numpy().view(np.uint64)
                for rows, found in units(batch["vector"]):
                    length = found.shape[1]
                    if length not in turns:
                        turns[length] = _random_turn(length)
                    turn, signs = turns[length]
                    label = mix(labels[rows] + np.uint64(length))
                    bits = np.packbits(found @ signs > 0, axis=1).view(np.uint64)[:, 0]
                    nodes = bits ^ label
                    if keys:
                        entries = mix(table_keys(found @ turn, size) + label[:, None])
                        nodes = np.repeat(nodes, entries.shape[1])
                        yield pa.RecordBatch.from_arrays([pa.array(entries.reshape(-1).view(np.int64)), pa.array(nodes.view(np.int64))], ["entry", "node"])
                    else:
                        yield pa.RecordBatch.from_arrays([batch["class"].take(pa.array(rows)), pa.array(nodes.view(np.int64))], ["class", "node"])
        return each
    return run


def near_sketches(entries: np.ndarray, nodes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all nodes with the same entry whose sketches differ in at most ``most`` bits; rows are in the order of entries."""
    first = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(entries)))
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    # Most entries have few nodes: compare each with the next one, the one after it, and so on, over all entries at once.
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, min(64, int(sizes.max(initial=0)))):
        one, other = nodes[:-step], nodes[step:]
        near = small[step:] & (entries[:-step] == entries[step:]) & (np.bitwise_count(one ^ other) <= most)
        a.append(one[near])
        b.append(other[near])
    for at, size in zip(first[sizes > 64], sizes[sizes > 64]):
        left, waiting = nodes[at:at + size], []
        while len(left):
            if not waiting:
                waiting, left = [left[0]], left[1:]
            one = waiting.pop()
            near = np.bitwise_count(left ^ one) <= most
            linked, left = left[near], left[~near]
            a.append(np.full(len(linked), one))
            b.append(linked)
            waiting += list(linked)
    return np.concatenate(a), np.concatenate(b)


def _meet(most: int):
    """Compare the sketches of each entry; an entry can go on in the next batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, nodes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                entries = np.append(entries, batch["entry"].to_numpy())
                nodes = np.append(nodes, batch["node"].to_numpy().view(np.uint64))
                if len(entries) < 100_000 or entries[0] == entries[-1]:
                    continue
            done = int(np.searchsorted(entries == entries[-1], True)) if batch is not None else len(entries)
            a, b = near_sketches(entries[:done], nodes[:done], most)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            entries, nodes = entries[done:], nodes[done:]
    return run


def _compare(cosine: float):
    """Links of two blocks, or within one: for each vector how many others it links to, and one that connects it."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        own, copies, classes = (group[c].to_numpy() for c in ("own", "n", "class"))
        ((_, found),) = units(group["vector"])
        linked = found @ found.T >= cosine
        if low != high:
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        parents, left, waiting = np.full(len(own), -1), np.ones(len(own), bool), []
        while left.any():
            one = waiting.pop() if waiting else int(left.argmax())
            left[one] = False
            near = np.flatnonzero(linked[one] & left)
            parents[near], left[near] = one, False
            waiting += near.tolist()
        return pa.table({"class": classes, "links": linked @ copies, "parent": pa.array(classes[parents], mask=parents < 0)})
    return run


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.93) -> DataFrame:
    """The vectors that each one is linked with, and its group.

    Two vectors of equal label are linked if their cosine is at least ``cosine``; groups are what links connect.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly, copies included), ``component_id`` (the least id
    in the group) and ``kept`` (true for the vector that has this id). Each row of the input gives one row, repeated
    rows too. A row without an id or label is linked with nothing, nor is a vector that is null, empty or zero or
    holds a null or non-finite number. Vectors of different lengths aren't linked. A link just at the limit is missed
    with a chance of about one in a hundred, unless its vectors are connected otherwise; closer ones hardly ever.
    """
    vector = F.col(vector_column)
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.when(usable, F.xxhash64(label_column, vector_column)).alias("class"), F.xxhash64(label_column).alias("label"), vector.alias("vector"))
    classes = saved(rows.where("class is not null").groupBy("class").agg(F.count("*").alias("n"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("vector").alias("vector")))

    sketch, turned = _sketch(cosine), math.acos(cosine) / math.pi
    most = math.ceil(64 * turned + 3.2 * math.sqrt(64 * turned * (1 - turned)))
    entries = classes.mapInArrow(sketch(keys=True), "entry long, node long").distinct()
    met = entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(_meet(most), "a long, b long").distinct()
    nodes = classes.select("class", "label", "vector").mapInArrow(sketch(keys=False), "class long, node long")
    groups = saved(nodes.join(connected_components(met), "node", "left").select("class", F.coalesce("component", "node").alias("group")))

    sizes = groups.groupBy("group").agg(F.count("*").alias("vectors")).where("vectors > 1").select("group", F.ceil(F.col("vectors") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    blocks = groups.join(sizes, "group").select("group", "class", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    compared = blocks.join(classes.select("class", "n", "vector"), "class").select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "class", "n", "vector")
    links = saved(compared.groupBy("group", "low", "high").applyInArrow(_compare(cosine), "class long, links long, parent long"))

    reached = connected_components(links.where("parent is not null").select(F.col("class").alias("a"), F.col("parent").alias("b"))).withColumnRenamed("node", "class")
    counted = classes.select("class", "n", "vec_id").join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").join(reached, "class", "left")
    counted = counted.select("class", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "class").alias("component"), F.col("vec_id").alias("first"))
    least = counted.groupBy("component").agg(F.min("first").alias("component_id"))
    found = rows.select("vec_id", "class").join(counted.join(least, "component").select("class", "n_links", "component_id"), "class", "left")
    group = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), group.eqNullSafe(F.col("vec_id")).alias("kept"))
