from __future__ import annotations

from statline.llm.queries import conversation_digests

SCHEMA = "conv_id long, turn long, role string, text string, segments int, place string"


def test_turns_without_an_id_stay_apart(spark):
    # Made-up turns.
    rows = [(None, 0, "user", f"question {i}", 0, "") for i in range(5)] + [(1, 1, "assistant", "b", 0, ""), (1, 0, "user", "a", 0, "")]
    found = conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in found) == [(0, 1)] * 5 + [(1, 2)]


def test_long_conversations_and_none(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], "word " * 50, 0, "") for i in range(4000)]
    (found,) = conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.n_turns, found.loss_chars, found.allowed) == (4000, 2000 * 250, True)
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
