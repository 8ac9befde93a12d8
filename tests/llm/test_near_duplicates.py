"""Groups of near copies against a brute-force comparison of all pairs."""

from __future__ import annotations

from statline.llm import near_duplicates as N
from statline.llm.components import connected_components
from tests.llm.helpers import edited, prose, words


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        w = words(text)
        n = min(size, len(w))
        sets[doc] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {d: (len(sets[d]), top(d), top(d) == d) for d in ids}


def found(spark, rows, **how):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in N.near_duplicates(df, **how).collect()}


def sample():
    rows = [(i, prose(i, 5 + 7 * i)) for i in range(40)]
    rows += [(100 + i, edited(prose(1000 + i % 3, 200), i, i % 9)) for i in range(90)]
    rows += [(300 + i, rows[i][1]) for i in range(0, 40, 4)]
    short = [prose(2000 + i, 20 + 5 * i) for i in range(21)]
    rows += [(500 + 3 * i + k, edited(text, k, k)) for i, text in enumerate(short) for k in range(3)]
    rows += [(400, None), (401, ""), (402, " \n\t"), (403, "one"), (404, "ONE"), (405, "one two"), (406, "Éa Éb"), (407, "éa éb")]
    return rows


def test_groups_equal_brute_force(spark):
    rows = sample()
    for size, percent in ((3, 85), (5, 80)):
        assert found(spark, rows, shingle=size, percent=percent) == brute_force(rows, size, percent)


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 20)
    rows = sample()
    assert found(spark, rows, shingle=3, percent=85) == brute_force(rows, 3, 85)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = prose(1, 60)
    df = spark.createDataFrame([(5, text, 1), (5, text, 2), (None, text, 3), (7, text, 4), (None, None, 5)], "doc_id long, text string, component_id long")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in N.near_duplicates(df).collect()), key=str)
    assert got == sorted([(5, 5, True), (5, 5, True), (None, 5, False), (7, 5, False), (None, None, True)], key=str)
    assert N.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(50)] + [(60, 61), (61, 60), (70, 70), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 60: 60, 61: 60}


def test_large_groups_cost_in_proportion(spark, monkeypatch):
    """Near copies are compared within their blocks; only documents unlike the first one meet other blocks."""
    monkeypatch.setattr(N, "BLOCK", 50)
    compared = []

    def counted(links):
        compared.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(N, "connected_components", counted)
    for copies in (300, 600):
        rows = [(i, edited(prose(1, 200), i, 1)) for i in range(copies)] + [(5000 + i, edited(prose(1, 200), i, 25)) for i in range(3)]
        groups = found(spark, rows)
        assert groups == brute_force(rows, 5, 80)
    assert compared[1] < 2.5 * compared[0]
