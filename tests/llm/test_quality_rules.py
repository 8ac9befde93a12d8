"""Quality measures against plain Python, and the cascade's verdicts in any order."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from statline.llm import quality_rules as Q
from tests.llm.helpers import WORD, prose


def by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated))


TEXTS = [
    None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "a a a a", "a a a a a b a a a", "É É É É", "x y z\x0bw\x85",
    "one two\none two\r\n\none two\n   \n", "\n\n\n", "## || a<b> $5 100%", "to be or not to be or not", prose(1, 300, 20), prose(2, 4000), "z" * 5000,
]


def test_measures_equal_plain_python(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:7] for r in Q.judge_documents(df).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(TEXTS)}


def test_order_of_rules_changes_no_verdict(spark):
    texts = [prose(i, 40 + 5 * i, 10 + 40 * i) for i in range(30)] + [prose(40, 100) + " ####" * 30, "same line of words here\n" * 40, "x" * 900 + prose(3, 60)] + TEXTS
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    judged = Q.judge_documents(df).select("doc_id", "kept", *["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]).cache()
    kept = {r.doc_id for r in judged.where("kept").collect()}
    values = {name: F.col(name) for name in judged.columns[2:]}
    assert {r.doc_id for r in judged.where(Q.cascade(Q.RULES[::-1], values)).collect()} == kept
    assert {r.doc_id for r in Q.filter_documents(df).collect()} == kept
    assert 15 < len(kept) < len(texts) - 15


def test_columns_stay_and_no_rows_give_none(spark):
    df = spark.createDataFrame([("t", prose(1, 80)), ("u", None)], "words string, text string")
    assert Q.filter_documents(df).collect() == [("t", prose(1, 80))]
    assert Q.filter_documents(df.limit(0)).columns == ["words", "text"]


def test_a_slow_rule_comes_after_a_fast_one_that_rejects_as_much(spark):
    df = spark.createDataFrame([(prose(i, 30 + i % 40),) for i in range(3000)], "text string").repartition(40)
    slow = Q.Rule("slow", ("n_words",), lambda n: F.aggregate(F.sequence(n, n + 3000), F.lit(0).cast("long"), lambda a, x: F.greatest(a, x % 7)) + n < 56)
    fast = Q.Rule("fast", ("n_words",), lambda n: n < 50)
    for rules in ([slow, fast], [fast, slow]):
        assert [r.name for r in Q.order_rules(df, rules)] == ["fast", "slow"]
