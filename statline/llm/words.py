"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D), with A-Z lower-cased.
Texts come as an Arrow binary array, so nothing is decoded and no Python object is made per word.
Two words differ in their hash except with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.session import checkpoint_dir

#: White space, as the inside of a regular expression's character class.
SPACE = r"\x20\x09-\x0D"
#: Bytes hashed at a time; temporary arrays take about 40 times as much memory.
SLICE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    return values, space


VALUES, IS_SPACE = _byte_tables()
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _ODD), ("down", _ODD_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Hashes of all words in order, where each begins and ends in ``data``, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and the n + 1 bounds between them; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut at white space, so that no word is split."""
    at = 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data):
            ahead = IS_SPACE[data[end:end + 4096]]
            if ahead.any():
                end += int(ahead.argmax())
                break
            end = min(end + 4096, len(data))
        yield at, end
        at = end


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 2048, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a bounded number of rows and bytes, whatever the session's batch size; a longer text is a part of its own."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        at = 0
        while at < len(batch):
            end = max(at + 1, min(at + rows, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1))
            yield batch.slice(at, end - at)
            at = end


def words(texts: pa.Array) -> Words:
    """The words of each text."""
    data, bounds = text_bytes(texts)
    hashes, starts, stops = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, end in _slices(data):
        part = data[at:end]
        blank = IS_SPACE[part]
        first = np.ones(len(part) + 1, bool)
        first[1:-1] = blank[:-1]
        cuts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        first[cuts] = True
        last = np.ones(len(part), bool)
        last[:-1] = blank[1:] | first[1:-1]
        begin, stop = np.flatnonzero(first[:-1] & ~blank), np.flatnonzero(last & ~blank) + 1
        up, down = powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(VALUES[part] * up[:len(part)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * down[begin]))
        starts.append(begin + at)
        stops.append(stop + at)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(stops), np.searchsorted(start, bounds), data)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-word sequences of one text, hashed and sorted; a shorter text is one sequence."""
    if not len(hashes):
        return hashes
    size = min(n, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * _ODD + hashes[k:len(hashes) - size + 1 + k])
    return distinct(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def count_words(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{SPACE}]+")), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """The rows as a checkpoint in the cluster's shared folder: computed once, and safe if executors are lost."""
    checkpoint_dir(df.sparkSession)
    if SparkContext._active_spark_context.getCheckpointDir() is None:
        SparkContext._active_spark_context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def unused(name: str, *frames: DataFrame) -> str:
    """A column name that none of the frames has."""
    taken = {c.lower() for f in frames for c in f.columns}
    while name.lower() in taken:
        name += "_"
    return name
