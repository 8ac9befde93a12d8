"""Plan shapes that matter at scale: pruning, partial aggregation, top-k, no Python outside extraction."""

from __future__ import annotations

import contextlib
import io

import pytest

from statline.operators import aggregates as A
from statline.operators import reports as R
from statline.operators.star import wide_rates
from statline.plans import dashboard, ingest, reports
from statline.session import scratch_root
from statline.sources.store import import_star_schema


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def managed_wide(spark, data_dir):
    store = import_star_schema(spark, f"{data_dir}/sf0.001", scratch_root(spark, "plans"))
    return wide_rates(store.read("fact_rates"), store.read("dim_hero"), store.read("dim_context"),
                      store.read("dim_scenario"), store.read("dim_time"))


def test_run_date_prunes_fact_partitions(managed_wide):
    text = plan(R.daily_summary(managed_wide, "2025-05-31"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert "(snapshot_date#" in text and "= 2025-05-31)" in text
    assert "WindowGroupLimit" in text


def test_fact_scan_reads_only_needed_columns(managed_wide):
    text = plan(A.top_heroes(managed_wide))
    fact_scan = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<hero_id")][0]
    assert "win_rate" in fact_scan and "context_id" in fact_scan
    assert "TakeOrderedAndProject" in text
    assert "HashAggregate" in text and "partial_sum" in text


@pytest.mark.parametrize("name", ["kpi_summary", "hero_map_matrix", "box_stats", "linear_forecast",
                                  "half_period_change", "detail_ranking", "win_histogram"])
def test_dashboard_plans_stay_in_the_jvm(spark, data_dir, name):
    text = plan(getattr(dashboard, name)(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_cleaning_uses_hash_aggregation(spark, data_dir):
    text = plan(ingest.cleaned(spark, f"{data_dir}/sf0.001"))
    assert "SortAggregate" not in text and "HashAggregate" in text
    assert "Window" not in text


def test_report_job_reads_back_what_it_wrote(spark, data_dir):
    df = reports.daily_summary(spark, f"{data_dir}/sf0.001")
    assert "Scan parquet" in plan(df) and df.count() <= 10


@pytest.mark.parametrize("name", ["kpi_summary", "hero_report_card", "hero_map_matrix", "radar_scores", "box_stats",
                                  "win_histogram", "half_period_change", "weekend_split_top", "daily_trend_top",
                                  "overview_page", "latest_day_leaderboard"])
def test_result_is_built_from_stored_cells(spark, data_dir, name):
    """The facts are read once, for the cells; what follows reads only these."""
    assert "fact_rates.parquet" not in plan(getattr(dashboard, name)(spark, f"{data_dir}/sf0.001"))
