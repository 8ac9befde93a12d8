"""The link between combat measures and winning, on made-up pairs."""

from __future__ import annotations

import statistics

import pytest

from statline.functions.text import match_key
from statline.operators.combat import combat_win_link
from statline.operators.star import COMBAT_MEASURES

IDS = "hero_id long, context_id long, scenario_id long, time_id long"
PAIRS = [(1.0, 50), (2.0, 48), (4.0, 51), (3.0, 55), (None, 52), (float("nan"), 40), (float("inf"), 41), (5.0, None)]


def links(spark, values, factor=1.0) -> dict:
    combat = spark.createDataFrame([(1, 1, 1, i, None if x is None else x * factor, 7.5, None, float(i)) for i, (x, _) in enumerate(values)], IDS + "".join(f", {m} double" for m in COMBAT_MEASURES))
    rates = spark.createDataFrame([(1, 1, 1, i, w) for i, (_, w) in enumerate(values)], IDS + ", w int").selectExpr("hero_id", "context_id", "scenario_id", "time_id", "cast(w as decimal(5,2)) win_rate")
    heroes = spark.createDataFrame([(1, "A", "tank")], "hero_id long, hero string, role string")
    return {r.measure: (r.pairs, r.correlation) for r in combat_win_link(combat, rates, heroes).collect()}


@pytest.mark.parametrize("factor", [1.0, 1e200, 1e-200])
def test_scale_of_a_measure_changes_nothing(spark, factor):
    usable = [(x, w) for x, w in PAIRS if x is not None and w is not None and 0 < x < 9]
    found = links(spark, PAIRS, factor)["eliminations_avg"]
    assert found == (4, pytest.approx(statistics.correlation(*zip(*usable))))


def test_equal_values_have_no_link(spark):
    found = links(spark, PAIRS[:4])
    assert found["deaths_avg"] == (4, None) and found["damage_avg"] == (0, None)
    assert links(spark, [(0.0, 1), (0.0, 2)])["eliminations_avg"] == (2, None)
    assert links(spark, PAIRS[:1])["eliminations_avg"] == (1, None)


def test_accents_never_change_a_match(spark):
    names = spark.createDataFrame([("Tế",), ("Té",), ("TE",), ("Ṩḗ",)], "hero string")
    assert [r[0] for r in names.select(match_key(names.hero)).collect()] == ["te", "te", "te", "se"]
