"""Slot-cell extraction against a brute-force reader built on the standard HTML parser."""

from __future__ import annotations

import re
import threading
from html.parser import HTMLParser
from pathlib import Path

from pyspark.sql import functions as F

from statline.sources import pages as P
from statline.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class _Cells(HTMLParser):
    """Reference reader: every slot element's stripped descendant text pieces."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells, self.stack = [], []

    def handle_starttag(self, tag, attrs):
        for _, idx in self.stack:
            if idx is not None:
                self.cells[idx][3] = True
        slot = dict(attrs).get("slot")
        idx = None
        if slot is not None:
            self.cells.append([slot, [], [], False])
            idx = len(self.cells) - 1
        if tag not in VOID:
            self.stack.append((tag, idx))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        for _, idx in self.stack:
            if idx is not None:
                self.cells[idx][1].append(data)
                if not self.cells[idx][3]:
                    self.cells[idx][2].append(data)


def reference_cells(doc):
    if not doc:
        return []
    p = _Cells()
    p.feed(doc)
    p.close()
    return [(s, i, "".join(x.strip() for x in full), "".join(x.strip() for x in lead))
            for i, (s, full, lead, _) in enumerate(p.cells)]


def parse(text):
    t = text.replace("%", "").strip()
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t) else None


def reference_rows(pages):
    out = {}
    for page in pages:
        firsts = {}
        for slot, _, full, _ in reference_cells(page["html"]):
            m = re.match(r"^cell-(.+)-(winrate|pickrate)$", slot, re.S)
            if m and (m.group(1), m.group(2)) not in firsts:
                firsts[(m.group(1), m.group(2))] = full
        for (slug, metric), text in firsts.items():
            if metric == "winrate":
                pick = firsts.get((slug, "pickrate"))
                out[(page["page_id"], slug)] = (parse(text), None if pick is None else parse(pick))
    return out


# Made-up page covering the markup variants the extractor must handle.
ODD_PAGE = (
    "<html><head><style>.a{color:red}</style><script>if (a < b) {}</script></head><body>"
    "<div><span slot=\"cell-ana-winrate\"> 51.3 % </span><span slot='cell-ana-pickrate'>2.5%</span></div>"
    "<div><span slot=\"cell-kilo-9-winrate\"><b>49.1</b>%</span></div>"
    "<div><span slot=\"cell-dva-winrate\">--</span><span slot=\"cell-dva-pickrate\">"
    "<span class=\"v\">7.25</span><small>%</small></span></div>"
    "<div><span slot=\"cell-ana-winrate\">99.9%</span></div>"
    "<div><span slot=\"cell-m&eacute;ra-winrate\">101.5%</span><br><span slot=\"cell-m&eacute;ra-pickrate\">"
    "1e2%</span></div><!-- <span slot=\"cell-ghost-winrate\">1%</span> -->"
    "</body></html>"
)


def test_odd_page_matches_reference():
    assert [c[:3] for c in P.page_cells(ODD_PAGE)] == [c[:3] for c in reference_cells(ODD_PAGE)]
    assert [c[3] for c in P.page_cells(ODD_PAGE)] == [c[3] for c in reference_cells(ODD_PAGE)]


def test_extract_rate_cells_on_built_pages(spark):
    rows = [(1, "2025-01-01", "PC", "Asia", 0, "All", ODD_PAGE), (2, "2025-01-01", "PC", "Asia", 1, "All", None),
            (3, "2025-01-02", "Console", "Europe", 0, "All", "<html>error</html>")]
    pages = (spark.createDataFrame(rows, "page_id long, d string, platform string, region string, "
                                         "queue int, tier string, html string")
             .withColumn("snapshot_date", F.to_date("d")).drop("d"))
    got = {(r.page_id, r.slug): (r.win_rate, r.pick_rate) for r in P.extract_rate_cells(pages).collect()}
    assert got == {(1, "ana"): (51.3, 2.5), (1, "kilo-9"): (49.1, None), (1, "dva"): (None, 7.25),
                   (1, "méra"): (101.5, None)}
    audit = P.crosscheck_cells(pages).collect()
    disagreements = {(r.slug, r.metric) for r in audit}
    assert disagreements == {("kilo-9", "win"), ("dva", "pick")}


def test_extract_rate_cells_matches_reference_on_landed_pages(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        pages = read_table(spark, f"{data_dir}/{scale}", "rate_pages")
        want = reference_rows([r.asDict() for r in pages.collect()])
        got = {(r.page_id, r.slug): (r.win_rate, r.pick_rate)
               for r in P.extract_rate_cells(pages).collect()}
        assert got == want


def test_difficulty_last_cell_wins_and_recodes(spark):
    # Made-up gallery pages.
    html1 = ("<i slot=\"ana-difficulty\">easy</i><i slot='ana-difficulty'> HARD\t</i>"
             "<i slot=\"bo-difficulty\"></i><i slot=\"cy-difficulty\">weird</i>"
             "<i slot=\"dee-difficulty\">Medium</i>")
    rows = [(1, "2025-01-01 00:00:00", html1), (2, "2025-02-01 00:00:00", None)]
    pages = (spark.createDataFrame(rows, "page_id long, t string, html string")
             .withColumn("fetched_at", F.to_timestamp("t")).drop("t"))
    got = {r.slug: r.difficulty for r in P.extract_difficulty(pages).collect()}
    assert got == {"ana": "Dificil", "bo": "Media", "cy": "Media", "dee": "Media"}


def worker_mb() -> float:
    """Memory of all Python workers on this machine."""
    total = 0
    for p in Path("/proc").glob("[0-9]*"):
        try:
            if b"pyspark.daemon" in (p / "cmdline").read_bytes():
                total += int(re.search(r"RssAnon:\s+(\d+)", (p / "status").read_text()).group(1))
        except (OSError, AttributeError):
            pass  # it ended meanwhile
    return total / 1024


def most_worker_mb(job) -> float:
    """How much the Python workers' memory grew, at most, while a job ran."""
    before, most, ended = worker_mb(), [0.0], threading.Event()

    def watch():
        while not ended.wait(0.02):
            most[0] = max(most[0], worker_mb())

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        job()
    finally:
        ended.set()
        watcher.join()
    return most[0] - before


def test_a_worker_holds_few_pages_at_once(spark):
    # Made-up pages of 200 kB, all in one partition.
    cell = F.concat(F.lit("<i slot='cell-ana-winrate'>"), F.repeat(F.lit("51.3 "), 40_000), F.lit("</i>"))
    pages = spark.range(0, 1000, 1, 1).select(F.col("id").alias("page_id"), cell.alias("html"))
    cells = P.slot_cells(pages, ["page_id"])
    read = []
    grown = most_worker_mb(lambda: read.append(cells.agg(F.count("full_text"), F.sum(F.length("full_text"))).first()))
    assert tuple(read[0]) == (1000, 1000 * 199_999)
    assert grown < 300
