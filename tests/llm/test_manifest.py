from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from statline.llm.manifest import COVERED, leaf, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int"


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The root over these nodes, and what stands beside the path from one of them."""
    beside = []
    while len(nodes) > 1:
        beside += [x for i, x in enumerate(nodes) if i // 3 == at // 3 and i != at]
        nodes, at = [joined(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [plain_leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))] for s in sources}
    tops = [climb(trees[s], 0)[0] for s in sources]
    out = []
    for r in rows:
        subroot, low = climb(trees[r[1]], trees[r[1]].index(plain_leaf(r)))
        root, high = climb(tops, sources.index(r[1]))
        out.append((r[0], plain_leaf(r), subroot, root, joined(*low, *high)))
    return out


def found_rows(spark, rows: list[tuple], text=None, levels: int = 7):
    table = spark.createDataFrame(rows, SCHEMA)
    found = leaf(*[text if c == "text" and text is not None else F.col(c) for c in COVERED])
    proof = F.array_join(F.transform("beside", lambda x: F.concat(x["before"], x["after"])), "")
    return manifest(table, found, levels=levels).withColumn("proof", F.sha2(proof.cast("binary"), 256))


ROWS = [(i, ["b", None, "é", "a", "a", "a"][i % 6], "en", i, f"line\n{i}" * (i % 4), 0) for i in range(60)]
ODD = [(None, "a", None, None, None, 1), (None, "a", None, None, "x", 1), (7, "b", "en", 7, "other text", 1), (100, "alone", "de", 1, "long " * 200_000, 1), (101, "", "", 0, "", 1)]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_plain_trees(spark, levels):
    """Also when blocks are so small that there are several floors."""
    rows = ROWS + ODD
    found = found_rows(spark, rows, levels=levels).select("doc_id", "leaf", "subroot", "root", "proof", (F.element_at("version", -1) == F.col("root")).alias("same")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(*r, True) for r in expected(rows)], key=str)


def test_a_changed_document_makes_a_version_of_its_own(spark):
    changed = found_rows(spark, ROWS, F.translate("text", "\n", "")).collect()
    roots = {r["doc_id"]: r["version"][-1] for r in changed}
    for i in (1, 4, 5, 6):
        others = [(*r[:4], r[4].replace("\n", ""), 0) if r[0] == i else r for r in ROWS]
        assert roots[i] == expected(others)[0][3]
    assert all((r["version"][-1] == r["root"]) == (r["doc_id"] % 4 == 0) for r in changed)
    assert all(len(r["version"]) == len(r["beside"]) + 1 for r in changed)


def test_one_document_and_none(spark):
    (only,) = found_rows(spark, ROWS[:1]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] and only["beside"] == [] and only["version"] == [only["leaf"]]
    assert found_rows(spark, ROWS).limit(0).count() == 0
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_and_no_check(spark):
    rows = ROWS[:9] * 2
    found = manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 18 and {r["root"] for r in found} == {expected(rows)[0][3]} and {r["version"] for r in found} == {None}
