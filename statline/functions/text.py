"""Column expressions for text cleaning, parsing, keys and labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character Python's str.split() breaks on,
# including no-break and ideographic spaces that \s misses.
_WS_CHARS = "".join(ch for ch in map(chr, range(0x3000 + 1)) if ch.isspace())
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in _WS_CHARS) + "]"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


_OTHER_WS = _WS_CHARS.replace(" ", "")


def squash_whitespace(c: Column) -> Column:
    """Trim and collapse runs of Unicode white space to one space; null stays null.

    Every white-space character is first translated to a plain space (no
    regular expression); runs are collapsed only when two spaces meet, so the
    common clean value passes with a character map and a trim.
    """
    spaced = F.translate(c, _OTHER_WS, " " * len(_OTHER_WS))
    collapsed = F.when(F.instr(spaced, "  ") > 0, F.regexp_replace(spaced, " {2,}", " ")) \
        .otherwise(spaced)
    return F.trim(collapsed)


def strip_whitespace(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def parse_percent(c: Column) -> Column:
    """Remove every ``%``, trim, and parse a plain decimal; anything else is null."""
    text = strip_whitespace(F.regexp_replace(c, "%", ""))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def slugify(name: Column) -> Column:
    """Join key of a hero name: lower-case, spaces to ``-``, ``:`` and ``.`` removed."""
    return F.translate(F.lower(name), " :.", "-")


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their unaccented base letters, from Unicode decomposition."""
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)
        base = "".join(b for b in base if not unicodedata.combining(b))
        if base != ch and len(base) == 1 and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def match_key(name: Column) -> Column:
    """Accent-free key: accents removed, only ASCII letters and digits kept, lower-cased."""
    plain = F.translate(name, ACCENTED, UNACCENTED)
    return F.lower(F.regexp_replace(plain, "[^A-Za-z0-9]", ""))


# Difficulty words on the gallery page and the warehouse's labels for them.
DIFFICULTY_LABELS = {"easy": "Facil", "medium": "Media", "hard": "Dificil"}
DIFFICULTY_DEFAULT = "Media"


def recode_with_default(c: Column, table: dict[str, str], default: str) -> Column:
    """Map text (ignoring case and surrounding white space) through ``table``; else ``default``."""
    key = F.lower(squash_whitespace(c))
    mapping = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), F.lit(default))


def percent_label(value: Column, digits: int = 1) -> Column:
    """``51.3%``: a value rounded half up to ``digits`` decimals with a percent sign."""
    rounded = F.round(value, digits)
    return F.when(value.isNotNull(),
                  F.concat(F.format_string(f"%.{digits}f", rounded), F.lit("%")))


def count_label(value: Column) -> Column:
    """Whole count with comma thousands separators (``1,234,567``)."""
    return F.format_number(value, 0)


def upper_label(value: Column) -> Column:
    return F.upper(value)
