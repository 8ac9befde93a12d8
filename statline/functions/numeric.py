"""Exact means and half-up rounding of rates held in hundredths.

Rates are percents with two decimals. Summing them as integer hundredths
(``LongType``) keeps every partial aggregate exact, so a mean does not depend
on how rows fall into partitions, equal means compare equal, and rounding a
mean half up never suffers from binary floating error. Ratios are rounded in
``DECIMAL(38,0)`` arithmetic so products of large counts cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def hundredths(rate: Column | str) -> Column:
    """A DECIMAL(p,2) rate as an exact count of hundredths."""
    c = F.col(rate) if isinstance(rate, str) else rate
    return (c * 100).cast("long")


def mean_parts(rate: Column | str, name: str) -> list[Column]:
    """Partial-aggregate columns ``<name>_s`` (sum of hundredths) and ``<name>_n`` (count)."""
    c = F.col(rate) if isinstance(rate, str) else rate
    return [F.sum(hundredths(c)).alias(f"{name}_s"), F.count(c).alias(f"{name}_n")]


def ratio_mean(s: Column | str, n: Column | str) -> Column:
    """Mean as a double from a hundredths sum and a count; null when the count is 0."""
    s = F.col(s) if isinstance(s, str) else s
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n > 0, s.cast("double") / n.cast("double") / F.lit(100.0))


def round_ratio_half_up(num: Column, den: Column, digits: int, scale: int = 2) -> Column:
    """Round the value ``num / den`` (in units of 10^-scale) half away from zero.

    Works entirely in integers: with ``d = den * 10^(scale-digits)`` the
    rounded magnitude is ``floor((2|num| + d) / 2d)``, taken as
    ``(x - pmod(x, y)) / y`` so the division is of an exact multiple.
    Returns a double with ``digits`` decimals, or null when ``den`` is 0 or null.
    """
    if digits > scale:
        raise ValueError("digits must not exceed the scale of the input")
    a = F.abs(num).cast(_WIDE)
    d = den.cast(_WIDE) * F.lit(10 ** (scale - digits)).cast(_WIDE)
    x = a * 2 + d
    y = d * 2
    q = ((x - F.pmod(x, y)) / y).cast("long")
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(10 ** digits)))


def rounded_mean(s: Column | str, n: Column | str, digits: int = 2) -> Column:
    """Half-up rounded mean from a hundredths sum and a count."""
    s = F.col(s) if isinstance(s, str) else s
    n = F.col(n) if isinstance(n, str) else n
    return round_ratio_half_up(s, n, digits)


def rounded_difference(s1: Column, n1: Column, s2: Column, n2: Column, digits: int = 2) -> Column:
    """Half-up rounding of ``s1/n1 - s2/n2`` computed exactly before rounding."""
    num = s1.cast(_WIDE) * n2.cast(_WIDE) - s2.cast(_WIDE) * n1.cast(_WIDE)
    den = n1.cast(_WIDE) * n2.cast(_WIDE)
    return F.when((n1 > 0) & (n2 > 0), round_ratio_half_up(num, den, digits))


def rescale_clamp(value: Column, offset: float, span: float, lo: float = 0.0,
                  hi: float = 100.0) -> Column:
    """``(value - offset) / span * 100`` clamped to [lo, hi]; NaN and null stay null."""
    v = F.when(~F.isnan(value), value)
    scaled = (v - F.lit(offset)) / F.lit(span) * F.lit(100.0)
    return F.least(F.lit(hi), F.greatest(F.lit(lo), scaled))


def coerce_rate(value: Column) -> Column:
    """A rate as a double where missing, unparseable or NaN values count as 0."""
    as_double = value.try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))
