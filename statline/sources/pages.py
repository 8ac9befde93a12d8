"""Reading slot cells out of landed HTML pages.

A page is one row with an ``html`` column. ``slot_cells`` turns each page
into one row per element that carries a ``slot`` attribute, with the element's
document position, its full text (every descendant text piece stripped and
joined) and its leading text (the text before its first child element).
Balancing nested tags is beyond a regular expression, so this one step runs in
Python, as a function of a single page; it is narrow (no shuffle) and
everything else (one row per cell, choosing the first or last cell, parsing
numbers, joins) is Spark expressions.
"""

from __future__ import annotations

import html as html_lib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions.text import parse_percent, recode_with_default, DIFFICULTY_DEFAULT, \
    DIFFICULTY_LABELS

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|([^<]+)|(<)",
    re.S,
)
_SLOT = re.compile(r"""(?:^|[\s/])slot\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))""", re.I)
# Elements that never have content, and elements whose content is raw text.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_RAW = {"script", "style"}

CELLS = T.ArrayType(T.StructType([
    T.StructField("slot", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lead_text", T.StringType()),
]))


def page_cells(doc: str | None) -> list[tuple[str, int, str, str]]:
    """(slot, position, full text, leading text) of every slot-bearing element."""
    if not doc:
        return []
    cells: list[list] = []      # [slot, pieces, lead pieces, child seen]
    stack: list[tuple[str, int | None]] = []
    pos = 0
    n = len(doc)
    while pos < n:
        m = _TOKEN.match(doc, pos)
        pos = m.end()
        close, name, attrs, text, lone = m.group(1), m.group(2), m.group(3), m.group(4), m.group(5)
        if text is not None or lone is not None:
            piece = html_lib.unescape(text) if text is not None else "<"
            for _, idx in stack:
                if idx is not None:
                    cell = cells[idx]
                    cell[1].append(piece)
                    if not cell[3]:
                        cell[2].append(piece)
            continue
        if name is None:
            continue
        tag = name.lower()
        if close:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        for _, idx in stack:
            if idx is not None:
                cells[idx][3] = True
        slot_m = _SLOT.search(attrs or "")
        idx = None
        if slot_m:
            value = next(g for g in slot_m.groups() if g is not None)
            cells.append([html_lib.unescape(value), [], [], False])
            idx = len(cells) - 1
        self_closing = (attrs or "").rstrip().endswith("/")
        if tag in _RAW and not self_closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(doc, pos)
            pos = end.end() if end else n
            continue
        if tag not in _VOID and not self_closing:
            stack.append((tag, idx))
    out = []
    for i, (slot, pieces, lead, _) in enumerate(cells):
        full = "".join(p.strip() for p in pieces)
        first = "".join(p.strip() for p in lead)
        out.append((slot, i, full, first))
    return out


def slot_cells(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """One row per slot-bearing element of every page, with the ``keep`` columns.

    Without Arrow, Spark hands a Python worker about a hundred pages at a time. An Arrow
    batch has up to 10,000, and their cells take gigabytes.
    """
    cells = F.udf(page_cells, CELLS, useArrow=False)
    return pages.select(*keep, F.inline(cells(html)))


PAGE_CONTEXT = ["page_id", "snapshot_date", "platform", "region", "queue", "tier"]
RATE_SLOT = r"^cell-(.+)-(winrate|pickrate)$"


def first_rate_cells(pages: DataFrame) -> DataFrame:
    """Per (page, slug): text of the first win cell and of the first pick cell.

    Only slugs with a win cell yield a row. The choice is an aggregation
    whose partial step runs where the cells were produced, so only one row
    per (page, slug) is shuffled.
    """
    cells = slot_cells(pages, PAGE_CONTEXT).where(F.col("slot").rlike(RATE_SLOT))
    cells = (cells.withColumn("slug", F.regexp_extract("slot", RATE_SLOT, 1))
             .withColumn("metric", F.regexp_extract("slot", RATE_SLOT, 2)))
    first = F.struct("pos", "full_text", "lead_text")
    is_win, is_pick = F.col("metric") == "winrate", F.col("metric") == "pickrate"
    g = cells.groupBy(*PAGE_CONTEXT, "slug").agg(
        F.min(F.when(is_win, first)).alias("w"), F.min(F.when(is_pick, first)).alias("p"))
    return g.where(F.col("w").isNotNull())


def extract_rate_cells(pages: DataFrame) -> DataFrame:
    """Observation rows from stats pages: one per (page, slug) with a win cell.

    Rate text loses every ``%``, is trimmed and parsed as a plain decimal;
    anything else is null. No range check here; cleaning does that.
    """
    g = first_rate_cells(pages)
    return g.select("page_id", "slug", "snapshot_date", "platform", "region", "queue", "tier",
                    parse_percent(F.col("w.full_text")).alias("win_rate"),
                    parse_percent(F.col("p.full_text")).alias("pick_rate"))


def crosscheck_cells(pages: DataFrame) -> DataFrame:
    """Disagreements between the full-text and the leading-text reading of each cell."""
    g = first_rate_cells(pages)
    both = g.select(
        "page_id", "slug",
        F.inline(F.array(
            F.struct(F.lit("win").alias("metric"),
                     parse_percent(F.col("w.full_text")).alias("full_value"),
                     parse_percent(F.col("w.lead_text")).alias("lead_value")),
            F.struct(F.lit("pick").alias("metric"),
                     parse_percent(F.col("p.full_text")).alias("full_value"),
                     parse_percent(F.col("p.lead_text")).alias("lead_value")))))
    return both.where(~F.col("full_value").eqNullSafe(F.col("lead_value")))


DIFFICULTY_SLOT = r"^(.+)-difficulty$"


def page_difficulties(pages: DataFrame) -> DataFrame:
    """Per (gallery page, slug): the last difficulty cell's text, recoded."""
    cells = slot_cells(pages.where(F.col("html").isNotNull()), ["page_id", "fetched_at"])
    cells = cells.where(F.col("slot").rlike(DIFFICULTY_SLOT)).withColumn(
        "slug", F.regexp_extract("slot", DIFFICULTY_SLOT, 1))
    g = cells.groupBy("page_id", "fetched_at", "slug").agg(
        F.max_by("full_text", "pos").alias("text"))
    return g.select("page_id", "fetched_at", "slug",
                    recode_with_default(F.col("text"), DIFFICULTY_LABELS, DIFFICULTY_DEFAULT)
                    .alias("difficulty"))


def latest_page(pages: DataFrame) -> DataFrame:
    """The page with the latest fetch time among those with html (ties to the larger id)."""
    usable = pages.where(F.col("html").isNotNull())
    last = usable.agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return usable.join(F.broadcast(last), "page_id", "left_semi")


def extract_difficulty(pages: DataFrame) -> DataFrame:
    """Slug and recoded difficulty from the latest gallery page."""
    return page_difficulties(latest_page(pages)).select("slug", "difficulty")
