"""Each query agrees with its DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import pytest

from statline.plans import api, dashboard, ingest, loads, reports
from tests.conftest import duck_rows, same_rows

CASES = [
    (reports, "daily_summary"), (reports, "platform_gap"), (reports, "role_ranking"),
    (reports, "validate_load"),
    *[(dashboard, n) for n in (
        "star_join_rates star_join_combat kpi_summary distinct_values mean_by_dimension "
        "tier_means role_mean_share role_counts mode_role_rollup role_profile hero_means hero_quadrants "
        "hero_map_matrix role_platform_matrix weekend_split_top platform_split_top "
        "region_pick_split_top most_consistent box_stats win_histogram zero_filled_means "
        "best_per_region best_per_map top_per_region_for_role latest_day_leaderboard top_heroes "
        "top_maps detail_ranking hero_table preview_page daily_trend_top linear_forecast day_over_day_change "
        "tier_trend "
        "half_period_change risers_and_fallers filter_observations competitive_rows top_tier_rows "
        "competitive_tier_ranking overview_page patch_comparison patch_meta_evolution combat_win_link "
        "warehouse_audit").split()],
    (dashboard, "union_sources"),
    *[(api, n) for n in (
        "list_heroes list_snapshots list_maps latest_rates top_win_rate top_pick_rate hero_by_map "
        "hero_by_region hero_history hero_series compare_dates combat_by_hero combat_kpis").split()],
    *[(ingest, n) for n in (
        "clean_observations cleaning_audit dedup_keep_first late_arrivals late_leader_change unmatched_slugs "
        "hero_slug_resolution").split()],
    *[(loads, n) for n in (
        "fill_null_role load_time_dimension skip_loaded_dates calendar_attributes context_grid "
        "fuzzy_hero_lookup apply_adjustments fill_from_baseline daily_load second_loader_backfill "
        "resolve_dimension_keys catch_up_load").split()],
]

FUNCTION_FOR = {"union_sources": "union_rates_and_combat"}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_dir, scale, module, name):
    folder = f"{data_dir}/{scale}"
    df = getattr(module, FUNCTION_FOR.get(name, name))(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(folder, getattr(module, name.upper() + "_SQL"))
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    assert same_rows(got, want) is None, same_rows(got, want)


def test_flagship_at_larger_scale(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in reports.daily_summary(spark, folder).collect()]
    _, want = duck_rows(folder, reports.DAILY_SUMMARY_SQL)
    assert len(got) == 10
    assert same_rows(got, want) is None
