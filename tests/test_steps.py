"""The single steps: DuckDB statements where SQL states them, plain Python elsewhere."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from statline.plans import ingest, steps
from statline.sources.tables import read_table
from tests.conftest import duck_rows, same_rows

WITH_SQL = ("scan_table sql_with_params append_facts upsert_facts filter_ignore_case drop_incomplete "
            "keep_in_range latest_snapshot latest_day as_of_day top_n_semi_join squash_whitespace "
            "slugify match_key coerce_types weekend_flag business_date rescale_clamp "
            "star_join_rankings fan_out_observations").split()

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", WITH_SQL)
def test_step_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    df = getattr(steps, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(folder, getattr(steps, name.upper() + "_SQL"))
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert same_rows(got, want) is None, same_rows(got, want)


_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def plain_percent(text):
    if text is None:
        return None
    body = text.replace("%", "").strip()
    return float(body) if _DECIMAL.fullmatch(body) else None


@pytest.mark.parametrize("scale", SCALES)
def test_parse_percent_against_python(spark, data_dir, scale):
    rows = steps.parse_percent(spark, f"{data_dir}/{scale}").collect()
    assert rows
    for r in rows:
        assert r.value == plain_percent(r.full_text), r


LABELS = {"easy": "Facil", "medium": "Media", "hard": "Dificil"}


@pytest.mark.parametrize("scale", SCALES)
def test_recode_with_default_against_python(spark, data_dir, scale):
    rows = steps.recode_with_default(spark, f"{data_dir}/{scale}").collect()
    assert rows
    for r in rows:
        key = " ".join(r.text.split()).lower() if r.text is not None else None
        assert r.difficulty == LABELS.get(key, "Media"), r


@pytest.mark.parametrize("scale", SCALES)
def test_enrich_with_default_against_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    roster = read_table(spark, folder, "roster").collect()
    base = {r.hero: (r.win_rate, r.pick_rate) for r in read_table(spark, folder, "hero_baselines").collect()}
    diff = {r.slug: r.difficulty for r in ingest.extract_difficulty(spark, folder).collect()}
    got = {r.hero: r for r in steps.enrich_with_default(spark, folder).collect()}
    assert len(got) == len(roster)
    for h in roster:
        slug = h.hero.lower().replace(" ", "-").replace(":", "").replace(".", "")
        row = got[h.hero]
        win, pick = base.get(h.hero, (Decimal("50.00"), Decimal("5.00")))
        assert (row.base_win, row.base_pick) == (win, pick)
        assert row.has_baseline == (h.hero in base)
        assert row.difficulty == diff.get(slug, "Media")
        assert row.role == h.role
