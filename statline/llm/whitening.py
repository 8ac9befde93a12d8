"""Embeddings along their main directions, each with variance 1.

Numbers are taken as whole 256ths, so counts, sums and distances are exact. Means and covariances are those
of the distinct vectors, so copies have no weight. Tasks sum up their share; only sums leave them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.eigenpairs import largest_eigenpairs
from statline.llm.words import saved


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _total(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> np.ndarray:
    """Sum up what ``part`` makes of each batch of vectors, first in tasks and then in a tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start
        for batch in batches:
            total = total + part(_matrix(batch["x"], dimensions))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)])], ["total"])

    parts = vectors.select("x").mapInArrow(run, "total binary").rdd.map(lambda row: pickle.loads(bytes(row["total"])))
    return parts.treeAggregate(start, lambda a, b: a + b, lambda a, b: a + b)


def _whole_sums(x: np.ndarray) -> np.ndarray:
    """Column sums as Python integers: the upper and lower halves of the numbers are summed apart, so nothing overflows."""
    return (x >> 32).sum(axis=0).astype(object) * 2 ** 32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The sum of (n x - sum)^2 over each row, exactly."""
    largest = float(n) * float(np.abs(x.astype(float)).max(initial=0)) + float(max(map(abs, sums)))
    kind = np.int64 if largest ** 2 * x.shape[1] < 2 ** 62 else object
    return ((x.astype(kind) * n - sums.astype(kind)) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's place along the components of the largest variance.

    Returns a row per vector and component: ``vec_id``, ``component`` (from 1, largest variance first), ``n`` (distinct
    vectors), ``deviation`` (the exact squared distance from the mean, times n squared, in 256ths), ``whitened`` (the
    place along the component, with mean 0 and variance 1), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity, at most). Each row of the input
    counts, repeated rows and ones without an id too. A vector that is null or empty, holds a null or non-finite number
    or has another length than most is left out. There are fewer components if the vectors vary in fewer directions,
    and no rows if all are equal or the table is empty.
    """
    vector = F.col(vector_column)
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.where(vector.isNotNull() & ~odd & (F.size(vector) > 0)).select(F.col(id_column).alias("vec_id"), F.transform(vector, lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    distinct = saved(rows.select("x").distinct())
    counts = distinct.groupBy(F.size("x").alias("dimensions")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("dimensions")).first()
    kind = vectors.select(id_column).dtypes[0][1]
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if counts is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions, n = counts["dimensions"], counts["n"]
    rows, distinct = (table.where(F.size("x") == dimensions) for table in (rows, distinct))

    sums = _total(distinct, dimensions, _whole_sums, np.zeros(dimensions, object))
    whole, rest = np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums])

    def covariance(x: np.ndarray) -> np.ndarray:
        centred = (x - whole) - rest
        return centred.T @ centred / n

    spread = _total(distinct, dimensions, covariance, np.zeros((dimensions, dimensions)))
    values, directions = largest_eigenpairs(spread, components)
    k, turn = len(values), directions / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        placed = ((x - whole) - rest) @ turn
        return placed.T @ placed / n

    error = float(np.abs(_total(distinct, dimensions, products, np.zeros((k, k))) - np.eye(k)).max(initial=0))
    explained = values / np.trace(spread) if k else values

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], dimensions)
            repeated = pa.array(np.repeat(np.arange(len(x)), k))
            far = pa.array(_deviations(x, n, sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(repeated), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)), far.take(repeated),
                 pa.array((((x - whole) - rest) @ turn).reshape(-1)), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, schema)
