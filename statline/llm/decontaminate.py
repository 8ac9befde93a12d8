"""Find passages of a benchmark in documents, even with some words changed.

An item counts as found where a document holds it with at most a fifth of its words inserted, deleted or
replaced. A seeded random walk copies a word sequence and sometimes repeats a word (the CGK embedding);
two sequences that differ by few edits then agree at most places. Each repetition walks anew and reads a
few places of every item-sized window; windows that agree there with an item are checked exactly. The
number of repetitions follows from how often items still agree after as many edits as are allowed.

A long item is looked for by its parts: with few edits in all, at least one part has few. Where a part is found,
the whole item is checked. Items of a few words are common phrases, so only lines that consist of them count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.words import Words, distinct, portions, unused, words

#: Items that are looked for in one pass over the documents.
ITEMS = 10_000
#: Places read in each repetition.
SAMPLED = 3
#: Fewer words are no passage; common phrases would match everywhere.
LEAST_WORDS = 5
#: Longer items are looked for by parts of about this many words.
PART_WORDS = 60


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn the item into some part of the text; bits of an integer hold a column of the table."""
    full, top, score = (1 << len(item)) - 1, 1 << (len(item) - 1), len(item)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    more, less, best = full, 0, score
    for word in text.tolist():
        equal = places.get(word, 0)
        diagonal = equal | less
        across = (((equal & more) + more) ^ more) | equal
        up, down = (less | ~(across | more)) & full, more & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = (down | ~(diagonal | up)) & full, up & diagonal
        best = min(best, score)
    return best


class Matcher:
    """Items prepared for the search; small enough to travel with each task."""

    def __init__(self, ids: list[int | None], texts: list[str | None], edits: float, recall: float, seed: int):
        found = words(pa.array(texts, pa.string()))
        self.items = [(ids[i], found.of(i)) for i in range(len(ids)) if len(found.of(i))]
        # What is looked for: the item, where the part begins in it, and the part's words.
        self.parts, self.lines = [], defaultdict(list)
        for i, (_, w) in enumerate(self.items):
            if len(w) < LEAST_WORDS:
                self.lines[w.tobytes()].append(i)
                continue
            pieces = 1 if len(w) <= 2 * PART_WORDS else -(-len(w) // PART_WORDS)
            cuts = np.linspace(0, len(w), pieces + 1).astype(int)
            self.parts += [(i, int(a), w[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        self.known = distinct(np.concatenate([np.zeros(0, np.uint64), *[w for _, _, w in self.parts]]))
        self.edits, self.random = edits, np.random.default_rng(seed)
        by_edits: dict[int, list[int]] = defaultdict(list)
        for i, (_, _, w) in enumerate(self.parts):
            by_edits[math.floor(edits * len(w))].append(i)
        self.groups = [(allowed, *self._repetitions(members, allowed, recall)) for allowed, members in sorted(by_edits.items())]

    def _repetitions(self, members: list[int], allowed: int, recall: float):
        """Walks, places to read and the items' values there, as many times as the wanted recall needs."""
        shortest = min(len(self.parts[i][2]) for i in members)
        changed = [self._edit(self.parts[i][2], allowed) for i in members for _ in range(-(-200 // len(members)))]
        originals = [self.parts[i][2] for i in members for _ in range(-(-200 // len(members)))]
        missed, walks = np.ones(len(changed)), []
        while not walks or missed.mean() > 1 - recall:
            walk = self.random.integers(0, 1 << 63, shortest, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            read = np.sort(self.random.choice(shortest, SAMPLED, replace=False))
            before, after = self._values(originals, walk, read), self._values(changed, walk, read)
            missed *= before != after
            own = [self.parts[i][2] for i in members]
            keys = [self._values(own, walk, read[:k + 1]) for k in range(SAMPLED)]
            order = np.argsort(keys[-1], kind="stable")
            walks.append((walk, read, [np.sort(k) for k in keys], np.array(members)[order]))
        return shortest - allowed, walks

    def _edit(self, item: np.ndarray, edits: int) -> np.ndarray:
        item = item.copy()
        for _ in range(edits):
            at, kind = self.random.integers(len(item)), self.random.integers(3)
            new = self.random.integers(0, 1 << 63, 1, dtype=np.uint64)
            item = np.concatenate([item[:at], new[:int(kind > 0)], item[at + int(kind < 2):]])
        return item

    def _values(self, sequences: list[np.ndarray], walk: np.ndarray, read: np.ndarray) -> np.ndarray:
        ends = np.cumsum([0, *[len(s) + len(walk) for s in sequences]])
        padded = np.concatenate([x for s in sequences for x in (s, np.zeros(len(walk), np.uint64))])
        return embedded(padded, ends[:-1], walk, read)[1]

    def _whole_lines(self, found: Words) -> Iterator[tuple[int, int]]:
        """Texts with a line that consists of the words of a very short item, and the item."""
        if not self.lines or not len(found.hashes):
            return
        breaks = np.flatnonzero(found.data == 10)
        first = np.ones(len(found.hashes) + 1, bool)
        first[1:-1] = np.searchsorted(breaks, found.starts[1:]) > np.searchsorted(breaks, found.stops[:-1])
        first[found.bounds] = True
        begins = np.flatnonzero(first)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a < LEAST_WORDS:
                for item in self.lines.get(found.hashes[a:b].tobytes(), ()):
                    yield int(np.searchsorted(found.bounds, a, "right") - 1), item

    def find(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """For each text that holds an item: the text's place, the item and the edits between them."""
        found = words(texts)
        best: dict[tuple[int, int], int] = dict.fromkeys(self._whole_lines(found), 0)
        if not self.parts:
            return [(text, self.items[item][0], distance) for (text, item), distance in sorted(best.items())]
        at = np.minimum(np.searchsorted(self.known, found.hashes), len(self.known) - 1)
        unknown = np.concatenate([[0], np.cumsum(self.known[at] != found.hashes)])
        for allowed, size, walks in self.groups:
            if len(found.hashes) < size:
                continue
            # A window with more words that no item has than there may be edits holds none of these items.
            starts = np.flatnonzero(unknown[size:] - unknown[:-size] <= allowed)
            text = np.searchsorted(found.bounds, starts, "right") - 1
            inside = starts + size <= found.bounds[text + 1]
            starts, text = starts[inside], text[inside]
            padded = np.concatenate([found.hashes, np.zeros(2 * size + allowed + 1, np.uint64)])
            checked: set[tuple[int, int]] = set()
            for walk, read, keys, members in walks:
                hits, values = embedded(padded, starts, walk, read, keys)
                low, high = np.searchsorted(keys[-1], values), np.searchsorted(keys[-1], values, "right")
                for hit, a, b in zip(hits, low, high):
                    for part in members[a:b]:
                        item, offset, own = self.parts[part]
                        pair = int(text[hit]), item
                        if best.get(pair) == 0 or (hit, part) in checked:
                            continue
                        checked.add((hit, part))
                        begin, end = found.bounds[pair[0]], found.bounds[pair[0] + 1]
                        distance = edit_distance(own, found.hashes[max(begin, starts[hit] - allowed):min(end, starts[hit] + len(own) + 2 * allowed)])
                        if distance <= allowed and len(own) < len(self.items[item][1]):
                            # The whole item, in steps of as many words as there may be edits: one check for all parts that lie alike.
                            own = self.items[item][1]
                            most = math.floor(self.edits * len(own))
                            step = (starts[hit] - offset) // (most + 1)
                            if (pair, step) in checked:
                                continue
                            checked.add((pair, step))
                            first = step * (most + 1) - most
                            distance = edit_distance(own, found.hashes[max(begin, first):min(end, first + len(own) + 4 * most + 1)])
                            if distance > most:
                                continue
                        elif distance > allowed:
                            continue
                        best[pair] = min(distance, best.get(pair, distance))
        return [(text, self.items[item][0], distance) for (text, item), distance in sorted(best.items())]


def embedded(sequence: np.ndarray, starts: np.ndarray, walk: np.ndarray, read: np.ndarray, wanted: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Walk from every start at once and hash the words met at the places to read.

    Returns the starts' numbers and hashes. With ``wanted``, the sorted hashes after each place, a start is
    given up as soon as its hash isn't among them.
    """
    left, at, out = np.arange(len(starts)), starts.copy(), np.zeros(len(starts), np.uint64)
    places = {int(step): k for k, step in enumerate(read)}
    for step in range(read[-1] + 1):
        word = sequence[at]
        at += ((word * walk[step]) >> np.uint64(63)).view(np.int64)
        if step in places:
            out = (out ^ word) * np.uint64(0x9E3779B97F4A7C15)
            if wanted is not None:
                keys = wanted[places[step]]
                keep = keys[np.minimum(np.searchsorted(keys, out), len(keys) - 1)] == out
                left, at, out = left[keep], at[keep], out[keep]
    return left, out


def _matchers(items: DataFrame, item_column: str, text_column: str, edits: float, recall: float, seed: int) -> Iterator[Matcher]:
    """The items in blocks of about ``ITEMS``."""
    items = items.select(F.col(item_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = -(-items.count() // ITEMS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().orderBy("id", "text").collect()
        yield Matcher([r.id for r in rows], [r.text for r in rows], edits, recall, seed)


def find_items(documents: DataFrame, items: DataFrame, edits: float = 0.2, recall: float = 0.99, seed: int = 0,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Which documents hold which items: ``doc_id``, ``item_id`` and ``edits``, the fewest word edits seen.

    Words are compared without regard to the case of A-Z. Null or empty texts and items match nothing. An item of
    fewer than five words is found where a whole line consists of it. Repeated documents are each reported; a repeated item is reported once. Ids are
    integers. The items are taken in blocks, with one pass over the documents for each.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for matcher in _matchers(items, item_column, item_text_column, edits, recall, seed):
        def search(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                rows = matcher.find(batch["text"])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int32())], ["doc_id", "item_id", "edits"])
        found = found.union(docs.mapInArrow(search, found.schema))
    return found


def _clean(matcher: Matcher, text: str):
    """Drops rows whose text holds an item, and the column with the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            keep = np.ones(len(batch), bool)
            keep[[row for row, _, _ in matcher.find(batch[text])]] = False
            yield batch.filter(pa.array(keep)).drop_columns([text])
    return run


def without_items(documents: DataFrame, items: DataFrame, edits: float = 0.2, recall: float = 0.99, seed: int = 0,
                  text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents that hold none of the items, with all their columns; see ``find_items``."""
    text = unused("searched", documents)
    for matcher in _matchers(items, item_column, item_text_column, edits, recall, seed):
        documents = documents.withColumn(text, F.col(text_column).cast("binary")).mapInArrow(_clean(matcher, text), documents.schema)
    return documents
