from __future__ import annotations

import tracemalloc

import pytest

from statline.llm.personal_data import Rewritten, find_personal_data, personal_spans


@pytest.mark.parametrize("text, kind, found", [
    # Made-up addresses and numbers.
    ("write jo[@]example[.]org now", 0, "jo[@]example[.]org"),
    ("host 1[.]2[.]3[.]4 is down", 1, "1[.]2[.]3[.]4"),
    ("mail jo\u200b@exam\u00adple.org\u200b.", 0, "jo\u200b@exam\u00adple.org"),
    ("jo (at) example dot org", 0, "jo (at) example dot org"),
    ("call plus four nine 30 1234567 today", 3, "plus four nine 30 1234567"),
    ("ｊｏ＠example.org", 0, "ｊｏ＠example.org"),
])
def test_disguises_are_marked_exactly(text, kind, found):
    _, spans = personal_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [(kind, found)]


def test_places_lead_back_to_the_source():
    text = "one two, a [dot] b\u200bc at x dot yz nine"
    new = Rewritten(text)
    assert new.text == "12, a.bc@x.yz 9"
    assert [text[slice(*new.source(i, i + 1))] for i in range(len(new.text))] == ["one two"] * 2 + [",", " ", "a", " [dot] ", "b", "c", " at ", "x", " dot ", "y", "z", " ", "nine"]


def test_long_texts_take_little_memory():
    text = "one word after another, " * 100_000 + "jo at example dot org"
    tracemalloc.start()
    _, spans = personal_spans(text)
    assert [text[a:b] for _, a, b in spans] == ["jo at example dot org"]
    assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    tracemalloc.stop()


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
