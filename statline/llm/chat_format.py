"""Format conversations for training: marked turns, and which parts a model is trained on.

A template declares the marks, which role may follow which, and whose texts are learned. Marks inside a
text get a backslash, which reading takes away again. All of it is column functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``begin`` role ``middle`` text ``end`` is a turn. ``follows`` has the roles allowed after each, "" being the start."""

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    #: Strings that tokenizers of other templates would take as marks.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })

    def __post_init__(self):
        marks = self.marks
        if any(len(m) < 2 or "\\" in m or set(m[1:]) & {x[0] for x in marks} for m in marks):
            raise ValueError("a mark needs two characters or more, no backslash, and no mark's first character after its own")

    @property
    def marks(self) -> tuple[str, ...]:
        return (self.begin, self.middle, self.end, *self.reserved)

    def _inside(self, backslash: str) -> str:
        """A mark's first character, where any number of backslashes and the rest of a mark follow."""
        first = "".join(sorted({re.escape(m[0]) for m in self.marks}))
        return rf"([{first}]){backslash}(?=\\*(?:{'|'.join(re.escape(m[1:]) for m in self.marks)}))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "$1")


def format_turns(conversations: DataFrame, template: Template = Template(), id_column: str = "conv_id") -> DataFrame:
    """Each turn as segments of text with a flag that says whether the model learns them.

    Reads the columns ``turn``, ``role`` and ``text``; returns ``conv_id``, ``place`` (from 1, by turn with
    null last, then role and text), ``allowed`` (whether the role may follow the one before it) and
    ``segments``. A null role or text is empty. Every turn without a conversation id is a conversation of
    its own, numbered in ``single``; repeated rows are turns of their own.
    Turns out of order are formatted, too; leave them out by ``allowed``.
    """
    rows = conversations.select(F.col(id_column).alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                F.when(F.col(id_column).isNull(), F.monotonically_increasing_id()).alias("single"))
    order = Window.partitionBy("conv_id", "single").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("before", F.coalesce(F.lag("role").over(order), F.lit("")))
    steps = [F.struct(F.lit(a).alias("before"), F.lit(b).alias("role")) for a, after in template.follows.items() for b in after]

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.array(
        segment(F.concat(F.lit(template.begin), template.escape(F.col("role")), F.lit(template.middle)), F.lit(False)),
        segment(template.escape(F.col("text")), F.col("role").isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)),
    )
    first = (F.col("place") == 1) | (F.col("before") != "")
    return rows.select("conv_id", "single", "place", (first & F.struct("before", "role").isin(*steps)).alias("allowed"), segments.alias("segments"))


def join_turns(turns: DataFrame) -> DataFrame:
    """Whole conversations: ``segments`` in order, ``formatted`` (their text), and ``allowed``: whether every turn was.

    A conversation's text must fit into one row.
    """
    parts = F.array_sort(F.collect_list(F.struct("place", "segments")))
    joined = turns.groupBy("conv_id", "single").agg(F.flatten(F.transform(parts, lambda x: x["segments"])).alias("segments"), F.bool_and("allowed").alias("allowed"))
    return joined.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of structs of role and text, as they were."""
    def parts(text: Column, mark: str) -> Column:
        return F.split(text, re.escape(mark))

    def turn(marked: Column) -> Column:
        sides = parts(F.get(parts(marked, template.end), F.lit(0)), template.middle)
        return F.struct(template.unescape(F.get(sides, F.lit(0))).alias("role"), template.unescape(F.get(sides, F.lit(1))).alias("text"))

    return F.transform(F.filter(parts(formatted, template.begin), lambda x, i: i > 0), turn)


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that the model learns, as it was."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"])), "")
