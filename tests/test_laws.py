"""Tests for mart invariants that must hold for any input."""

from random import Random

import pytest
from pyspark.sql.functions import col

from pacemill.marts.catalog import MARTS, Models
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.inputs import RAW_TABLES, Inputs
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_rows, assert_same_tables
from tests.made_up import tokyo_noon, raw, step, zone


def build_models(inputs: Inputs) -> Models:
    return Models(inputs, DEFAULT_SETTINGS).pin(
        "dated_sessions", "steps_daily", "load_daily"
    )


@pytest.fixture(scope="module")
def marts(spark, awkward_dir) -> Models:
    return build_models(Inputs(spark, awkward_dir))


def test_marts_are_invariant_to_duplicates_row_order_and_other_subjects(marts, given):
    tables = make_edge_case_tables()
    rng = Random(7)
    extra_subject_id = 77
    for name in RAW_TABLES:
        rows = tables[name]
        rows += rng.sample(rows, 200) + [
            (extra_subject_id, *row[1:]) for row in rng.sample(rows, 200)
        ]
        rng.shuffle(rows)
    # Give the extra subject values large enough to overflow when summed.
    start_times = [tokyo_noon("11-05"), "2026-11-05T04:00:00Z", tokyo_noon("11-06")]
    tables["raw_steps"] += [
        raw(step(start, 2**63 - 1), extra_subject_id) for start in start_times
    ]
    tables["raw_zone_minutes"] += [
        raw(zone(start, 2**63 - 1), extra_subject_id) for start in start_times
    ]

    perturbed_marts = build_models(given(**tables))
    filtered_marts = {
        name: perturbed_marts[name].filter(col("subject_id") != extra_subject_id)
        for name in MARTS
    }
    assert_same_tables(filtered_marts, marts, MARTS)


@pytest.mark.parametrize(
    "name", ["exercise_daily_categorized", "exercise_weekly", "exercise_monthly"]
)
def test_total_minutes_reconcile_across_exercise_marts(marts, name):
    def sum_minutes_by_subject(mart_name: str):
        return marts[mart_name].groupBy("subject_id").sum("duration_minutes")

    assert_rows(sum_minutes_by_subject(name), sum_minutes_by_subject("exercise_daily"))


@pytest.mark.parametrize("name", MARTS)
def test_mart_is_unique_at_its_grain(marts, name):
    assert marts[name].groupBy(*MARTS[name].grain).count().filter("count > 1").isEmpty()
