from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from statline.llm.decontaminate import Matcher, _clean
from tests.llm.helpers import prose


def changed(item: list[str], edits: int, rng) -> str:
    text = list(item)
    for _ in range(edits):
        at, kind = rng.integers(len(text)), rng.integers(3)
        text[at:at + int(kind < 2)] = [f"new{rng.integers(10**6)}"] * int(kind > 0)
    return " ".join(text)


def test_very_long_items_are_prepared_quickly_and_found():
    rng, item, began = np.random.default_rng(7), prose(1, 10_000).split(), time.process_time()
    matcher = Matcher([1, 2], [" ".join(item), prose(2, 2000)], 0.2, 0.99, 0)
    assert time.process_time() - began < 20
    texts = [f"{prose(i, 500)} {changed(item, 2000, rng)} {prose(i + 9, 50)}" for i in range(20)]
    found = matcher.find(pa.array(texts))
    assert len(found) >= 19 and all(i == 1 and edits <= 2000 for _, i, edits in found)
    # A fifth of the item is not the item, nor is one with too many changes.
    assert matcher.find(pa.array([" ".join(item[:2000]), changed(item, 4500, rng)])) == []
    assert matcher.find(pa.array(["x " + " ".join(item)])) == [(0, 1, 0)]


def test_short_items_are_found_as_whole_lines():
    matcher = Matcher([1, 2, 3, 4], ["Too Short", "one", "", None], 0.2, 0.99, 0)
    texts = ["too short", "it is too short", "a\n too \t short \nb", "too\nshort", None, "", "x\nONE", "one more", "\n\none\n\ntoo short\none"]
    assert matcher.find(pa.array(texts)) == [(0, 1, 0), (2, 1, 0), (6, 2, 0), (8, 1, 0), (8, 2, 0)]


def test_texts_are_searched_in_portions_of_bounded_size():
    class Sizes(Matcher):
        def __init__(self):
            super().__init__([1], ["too short"], 0.2, 0.99, 0)
            self.seen = []

        def find(self, texts):
            self.seen.append((len(texts), texts.nbytes))
            return super().find(texts)

    texts = ["too short" if i % 3 == 0 else f"{i} " * 400 for i in range(9000)]
    batch = pa.record_batch({"doc_id": pa.array(range(9000)), "searched": pa.array(texts).cast(pa.binary())})
    matcher = Sizes()
    kept = [i for part in _clean(matcher, "searched")(iter([batch])) for i in part["doc_id"].to_pylist()]
    assert kept == [i for i in range(9000) if i % 3]
    assert sum(n for n, _ in matcher.seen) == 9000 and max(size for _, size in matcher.seen) < 5 << 20
