"""Exact half-up rounding against rational arithmetic."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from statline.functions.numeric import round_ratio_half_up, rounded_difference
from statline.functions.text import match_key, parse_percent, slugify, squash_whitespace


def half_up(q: Fraction, digits: int) -> float:
    scaled = abs(q) * 10 ** digits
    r = int(scaled + Fraction(1, 2))
    return float(Fraction(r if q >= 0 else -r, 10 ** digits))


def test_rounded_mean_matches_fractions(spark):
    rng = random.Random(7)
    cases = [(s, n) for s, n in [(1005, 2), (-1005, 2), (15, 10), (25, 10), (1, 3), (2, 3), (0, 5)]]
    cases += [(rng.randint(-10 ** 9, 10 ** 9), rng.randint(1, 10 ** 6)) for _ in range(300)]
    df = spark.createDataFrame(cases, "s long, n long")
    for digits in (0, 1, 2):
        out = df.select("s", "n", round_ratio_half_up(F.col("s"), F.col("n"), digits).alias("r")).collect()
        for row in out:
            assert row.r == half_up(Fraction(row.s, row.n) / 100, digits), (row.s, row.n, digits)


def test_rounded_difference_is_exact(spark):
    df = spark.createDataFrame([(10, 4, 5, 2, 0.0), (7, 3, 2, 3, 0.02), (1, 1, 0, 0, None)],
                               "a long, b long, c long, d long, want double")
    got = df.select(rounded_difference(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("r"),
                    "want").collect()
    assert [r.r for r in got] == [r.want for r in got]


def test_text_helpers(spark):
    rows = [(" 51.3 % ",), ("--",), ("1_0",), ("5d",), (None,), ("\t12\n",), ("+.5%",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.v for r in df.select(parse_percent(F.col("t")).alias("v")).collect()]
    assert got == [51.3, None, None, None, None, 12.0, 0.5]
    names = spark.createDataFrame([("Kilo: 9",), ("Dr. Okra",), ("Mé.Ra",), ("Lúmen",), ("!!",)], "h string")
    got = [tuple(r) for r in names.select(slugify(F.col("h")), match_key(F.col("h"))).collect()]
    assert got == [("kilo-9", "kilo9"), ("dr-okra", "drokra"), ("méra", "mera"), ("lúmen", "lumen"),
                   ("!!", "")]
    ws = spark.createDataFrame([("  a  \t b\n",), (None,), ("　",)], "t string")
    assert [r.v for r in ws.select(squash_whitespace(F.col("t")).alias("v")).collect()] == ["a b", None, ""]
