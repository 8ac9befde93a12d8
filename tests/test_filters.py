"""Every filter field against plain Python: single values, lists, nulls, and inclusive dates."""

from __future__ import annotations

import datetime as dt

import pytest

from statline.operators.filters import Filters

DAY = dt.date(2025, 5, 1)
FIELDS = ["hero", "role", "platform", "region", "map_name", "tier", "game_mode"]
ROWS = [tuple(v if (i >> k) % 3 else None for k, v in enumerate("abcdefg")) + (DAY + dt.timedelta(days=i % 4),) for i in range(24)]
ROWS += [tuple(x.upper() for x in "abcdefg") + (None,)]


@pytest.mark.parametrize("field", FIELDS)
def test_values_and_lists(spark, field):
    df = spark.createDataFrame(ROWS, ", ".join(f"{f} string" for f in FIELDS) + ", snapshot_date date")
    at = FIELDS.index(field)
    value = "abcdefg"[at]
    for given, wanted in ((value, {value}), ([value, value.upper()], {value, value.upper()}), ([], None), ("", None), (None, None)):
        expected = [r for r in ROWS if wanted is None or r[at] in wanted]
        assert Filters(**{field: given}).apply(df).count() == len(expected)
    assert Filters(**{field: "absent"}).without(field).apply(df).count() == len(ROWS)


def test_dates_are_inclusive(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{f} string" for f in FIELDS) + ", snapshot_date date")
    got = Filters(start=DAY + dt.timedelta(days=1), end="2025-05-03").apply(df).count()
    assert got == sum(r[-1] is not None and 1 <= (r[-1] - DAY).days <= 2 for r in ROWS)
