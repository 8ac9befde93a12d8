"""Find personal data in texts: e-mail and IP addresses, payment cards and phone numbers, disguised ones too.

A disguise is undone by rewriting: letters and digits that only look like Latin ones, digits spelled as
words, and "at" and "dot" written out. Every character of the rewritten text knows which part of the source
it stands for, so that what is found there can be marked in the source.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХІЈЅаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
    "ABEKMHOPCTXIJSaeopcyxijsdqwABEZHIKMNOPTYXovp",
) | {0xFF01 + i: 0x21 + i for i in range(94)}  # full-width forms
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = f"(?a:{'|'.join(DIGITS)})"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_PATTERN = (
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}| at (?=[a-z0-9-]+(?:{_OPEN}dot{_CLOSE}| dot )))"
    rf"|(?P<dot>{_OPEN}(?:dot|\.){_CLOSE}|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    rf"|(?P<plus>\bplus[ -](?=(?:{_DIGIT})\b|[0-9]))"
    rf"|(?P<digits>\b(?:{_DIGIT})(?:[ -](?:{_DIGIT}))*\b)"
)
#: Characters without width hide in texts that aren't plain ASCII only; soft hyphens are among them.
DISGUISES = re.compile(_PATTERN, re.IGNORECASE)
HIDDEN_TOO = re.compile(_PATTERN + "|(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= sum(c in "0123456789" for c in found) <= 15


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the text says openly, in order."""
    out = [(0, *span) for span in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        for kind, pattern, valid in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, _is_phone)):
            out += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return out


class Rewritten:
    """A text without disguises, and where its parts come from; only places where both texts shift are kept."""

    def __init__(self, source: str):
        plain = source if source.isascii() else source.translate(LOOKALIKES)
        parts, at, length = [], 0, 0
        # For each rewritten part where it begins and ends in the new text and in the source.
        self.begins, self.shifts = [0], [(0, 0, 0)]
        for m in (DISGUISES if plain.isascii() else HIDDEN_TOO).finditer(plain):
            kind = m.lastgroup
            new = {"at": "@", "dot": ".", "plus": "+", "hidden": ""}.get(kind)
            new = "".join(DIGITS[w] for w in re.split("[ -]", m[0].lower())) if new is None else new
            parts += [plain[at:m.start()], new]
            length += m.start() - at
            self.begins.append(length)
            length += len(new)
            self.shifts.append((length, m.start(), m.end()))
            at = m.end()
        self.text = "".join([*parts, plain[at:]])
        self.changed = bool(parts) or plain != source

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where a part of the new text stands in the source."""
        stop, begin, after = self.shifts[bisect_right(self.begins, start) - 1]
        first = begin if start < stop else after + start - stop
        stop, _, after = self.shifts[bisect_right(self.begins, end - 1) - 1]
        return first, after if end <= stop else after + end - stop


def _uncovered(span: tuple[int, int, int], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """The parts of a span that lie outside all of the others, which are in order."""
    kind, start, end = span
    for a, b in taken:
        if a < end and start < b:
            if start < a:
                yield kind, start, a
            start = b
    if start < end:
        yield kind, start, end


def personal_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The open identifiers, and these with the disguised ones.

    Spans of a kind never overlap: where an identifier is open in part, the disguised rest is a span of its own.
    """
    base = identifiers(text)
    undone = Rewritten(text)
    if not undone.changed:
        return base, base
    spans = [(kind, *undone.source(a, b)) for kind, a, b in identifiers(undone.text)]
    taken = [[(a, b) for k, a, b in base if k == kind] for kind in range(len(KINDS))]
    more = [part for s in spans for part in _uncovered(s, taken[s[0]])]
    return base, sorted(base + more)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data in every text, as spans of code points.

    Returns ``doc_id``, the number of open identifiers of each kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256``, a digest of their spans, and ``spans``: those and the disguised ones as
    kind:start:end by kind and start, joined by commas. A null text is empty. Each input row gives one row.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [personal_spans(text.as_py() or "") for text in batch["text"]]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in range(len(KINDS))]
            digests = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, digests, pa.array([_listed(spans) for _, spans in found], pa.string())],
                                             ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
