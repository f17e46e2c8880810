"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from pacemill.cli import discover_queries
from pacemill.marts.catalog import Models
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.inputs import Inputs, ArrivalWindowView
from tests.comparing import get_physical_plan

QUERIES = discover_queries()

# Queries that build a single lazy plan, mapped to the number of raw tables each one scans.
EXPECTED_RAW_SCANS = {
    "stage_steps": 1,
    "cross_platform_steps": 1,
    "steps_daily_home_zone": 1,
    "strength_overview": 1,
    "table_diff": 1,
    "week_kpi": 1,
    "acwr_zone_episodes": 3,
    "compare_weeks": 3,
    "freshness_history": 3,
    "late_arrival_profile": 3,
    "staging_reconciliation": 3,
    "strength_load_contrast": 3,
    "week_summary": 3,
}


@pytest.mark.parametrize(("name", "tables"), EXPECTED_RAW_SCANS.items())
def test_query_parses_each_table_once_and_stays_parallel(
    spark, small_dir, name, tables
):
    result_df = QUERIES[name](spark, small_dir)
    result_df.collect()
    plan = get_physical_plan(result_df)
    assert plan.count("from_json(") == tables
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


def test_step_deduplication_preaggregates_and_shuffle_key_includes_start_text(
    spark, small_dir
):
    plan = get_physical_plan(QUERIES["stage_steps"](spark, small_dir))
    shuffle = re.search(r"Exchange hashpartitioning\(.*start_text.*", plan)
    assert shuffle and "partial_min_by" in plan[shuffle.end() :]


def test_acwr_reads_step_dates_without_deduplicating_steps(spark, small_dir):
    plan = get_physical_plan(
        Models.over(spark, small_dir, DEFAULT_SETTINGS)["acwr_daily"]
    )
    assert plan.count("partial_min_by") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    full_plan = get_physical_plan(Models(inputs, DEFAULT_SETTINGS)["steps_daily"])
    assert "ReadSchema: struct<subject_id:bigint,raw:string>" in full_plan
    incremental_plan = get_physical_plan(
        Models(
            ArrivalWindowView(inputs, since=DEFAULT_SETTINGS.week_cutoff),
            DEFAULT_SETTINGS,
        )["load_daily"]
    )
    assert "GreaterThanOrEqual(loaded_at" in incremental_plan
