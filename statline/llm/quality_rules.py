"""Quality rules for documents, tried in the order that rejects most for the least work.

Each rule names the measures that it reads and says when it rejects. On a sample, every rule is timed
and its rejections are counted; a cascade then tries the rules by rejections per second and stops at
the first that rejects, so the costly measures are computed only for what cheap rules let through.
The order changes only the time taken, never which documents are kept. All of it is column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.words import SPACE, saved

#: Words in a window whose repetition within a text counts.
WINDOW = 3


def text_words(text: Column) -> Column:
    """The words of a text in order, case kept; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """A column made from a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside windows of three words that the text has twice or more, the first of them included.

    Each window's hash takes its upper bits and its place the lower ones, so that one sort brings equal
    windows together and still knows where they are.
    """
    places = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + F.lit(1.0)))).cast("long")

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def tail(x: Column) -> Column:
        return F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(0)))

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, tail(at), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def twice(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, places) + i))
        near = _let(keys, lambda k: F.filter(F.zip_with(k, tail(k), lambda a, b: F.when(a - F.pmod(a, places) == b - F.pmod(b, places), F.array(F.pmod(a, places), F.pmod(b, places)))), lambda x: x.isNotNull()))
        return _let(F.sort_array(F.array_distinct(F.flatten(near))), covered)

    found = _let(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(twice(h)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0).cast("long"))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What rules can read of a text: a count for each name."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` of the named measures is true."""

    name: str
    reads: tuple[str, ...]
    rejects: Callable[..., Column]


#: Documents too short to learn from.
TOO_SHORT = Rule("too short", ("n_words",), lambda n: n < 50)
#: More than half of the words lie in repeated windows.
REPETITIVE = Rule("repetitive", ("n_repeat_words", "n_words"), lambda r, n: 100 * r > 50 * n)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", ("n_symbols", "n_words"), lambda s, n: 10 * s > 3 * n),
    Rule("repeated lines", ("n_dup_lines", "n_lines"), lambda d, n: 10 * d > 3 * n),
    Rule("word length", ("word_chars", "n_words"), lambda c, n: (c < 2 * n) | (c > 20 * n)),
)


#: Copies of the sample that a rule is timed on.
COPIES = 8


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", sample: int = 500) -> list[Rule]:
    """The rules by documents rejected per second, as measured on about ``sample`` documents from all partitions.

    A rule's time is what more copies of the sample take beyond one, so starting a job and compiling don't count.
    """
    n = documents.count()
    text = saved(documents.select(F.col(text_column).alias("text")).sample(min(1.0, sample / max(n, 1)), 1).repartition(2))
    worth = {}
    for rule in rules if n else ():
        accepts = _let(text_words(F.col("text")), lambda words: cascade([rule], measures(F.col("text"), words)))
        took = []
        for copies in (1, 1, COPIES):
            repeated = text.select("text", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
            began = time.perf_counter()
            rejected = repeated.agg(F.count_if(~accepts)).first()[0] / copies
            took.append(time.perf_counter() - began)
        worth[rule.name] = (rejected + 0.5) / max(took[2] - took[1], 1e-3)
    return sorted(rules, key=lambda rule: -worth.get(rule.name, 0))


def cascade(rules: Sequence[Rule], values: dict[str, Column]) -> Column:
    """True if no rule rejects; a rule is tried only if those before it let the document through."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(*[values[m] for m in rule.reads]), F.lit(False)).otherwise(verdict)
    return verdict


def filter_documents(documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null text counts as empty, so the default rules reject it. Repeated rows are judged alike; without
    rows the result is empty.
    """
    text = F.col(text_column)
    ordered = order_rules(documents, rules, text_column)
    return documents.where(_let(text_words(text), lambda words: cascade(ordered, measures(text, words))))


def judge_documents(documents: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its measures, and ``kept``: whether the cascade of rules lets it through; a null text counts as empty."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = _let(text_words(F.col("text")), lambda words: F.struct(*[c.alias(name) for name, c in measures(F.col("text"), words).items()]))
    measured = rows.select(F.col("id").alias("doc_id"), counted.alias("counted")).select("doc_id", "counted.*")
    ordered = order_rules(documents, rules, text_column)
    return measured.withColumn("kept", cascade(ordered, {name: F.col(name) for name in measured.columns}))
