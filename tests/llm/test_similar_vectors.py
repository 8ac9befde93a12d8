from __future__ import annotations

import numpy as np

from statline.llm.similar_vectors import NEIGHBOURS, nearest, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple], cosine: float) -> list[tuple]:
    """Compare all pairs."""
    def usable(i, v, label):
        return i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    units = [np.array(v, np.float32).astype(float) if usable(i, v, label) else None for i, v, label in rows]
    units = [None if u is None else u / np.linalg.norm(u) for u in units]
    linked = [[j for j in range(len(rows)) if j != i and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]
               and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine] for i in range(len(rows))]
    out = []
    for i, row in enumerate(rows):
        seen, waiting = {i}, [i]
        while waiting:
            more = set(linked[waiting.pop()]) - seen
            seen |= more
            waiting += more
        least = min((rows[j][0] for j in seen), default=None) if row[0] is not None else None
        out.append((row[0], len(linked[i]), least, least == row[0]))
    return sorted(out, key=str)


def at_cosine(rng, v: np.ndarray, cosine: float) -> np.ndarray:
    other = rng.normal(size=len(v))
    other -= (other @ v) * v / (v @ v)
    return cosine * v / np.linalg.norm(v) + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


def made_up(rng, n: int, dimensions: int) -> list[tuple]:
    """Random vectors, one group of near copies, and pairs around the limit."""
    vectors = list(rng.normal(size=(n, dimensions)))
    vectors += [at_cosine(rng, vectors[0], 0.99) for _ in range(n)]
    vectors += [at_cosine(rng, vectors[i], c) for i in range(1, n) for c in (0.9, 0.96)]
    vectors += vectors[5:9] * 30
    return [(1000 - i, [float(np.float32(x)) for x in v], i % 7 % 2) for i, v in enumerate(vectors)]


def test_same_groups_as_all_pairs(spark):
    rows = made_up(np.random.default_rng(3), 80, 64) + made_up(np.random.default_rng(4), 20, 10)
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 0.93)


def test_links_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("statline.llm.similar_vectors.BLOCK", 25)
    rows = [(i, v, 1) for i, v, _ in made_up(np.random.default_rng(5), 60, 64)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 0.93)


def test_odd_rows(spark):
    v = [0.5, -1.0, 2.0]
    rows = [(1, v, 1), (1, v, 1), (2, [2 * x for x in v], 1), (3, v, 2), (4, v, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0, 0.0], 1),
            (8, [float("nan"), 1.0, 1.0], 1), (9, [float("inf"), 1.0, 1.0], 1), (10, [None, 1.0, 1.0], 1), (11, v[:2], 1), (None, v, 1), (12, [x * 1e30 for x in v], 1)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA + ", class string, n int")
    found = sorted(map(tuple, similar_vectors(table).collect()), key=str)
    assert found == sorted([(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (12, 3, 1, False), (None, 0, None, True)] + [(i, 0, i, True) for i in range(3, 12)], key=str)
    assert similar_vectors(table.limit(0)).count() == 0


def test_few_pairs_at_the_limit_are_missed(spark):
    rng = np.random.default_rng(6)
    pairs = [(v, at_cosine(rng, v, 0.932)) for v in rng.normal(size=(1500, 64))]
    rows = [(2 * i + k, [float(x) for x in v], 0) for i, pair in enumerate(pairs) for k, v in enumerate(pair)]
    assert similar_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links = 1").count() >= 0.97 * len(rows)


def test_nearest_lattice_point():
    """No neighbouring lattice point is closer, and the point is in the lattice."""
    points = np.random.default_rng(7).normal(size=(500, 8)) * 3
    found = nearest(points)
    assert len(NEIGHBOURS) == 241
    assert np.all(found.sum(axis=1) % 2 == 0) and np.all((2 * found) % 2 == ((2 * found) % 2)[:, :1])
    away = ((points[:, None] - found[:, None] - NEIGHBOURS[None]) ** 2).sum(axis=2)
    assert np.all(away[:, :1] <= away + 1e-9)
