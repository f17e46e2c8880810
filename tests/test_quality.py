"""Tests for the freshness gate, data quality rules, audits and profiling."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pacemill.quality import history, profile, queries
from pacemill.quality.audits import CustomAudit, run_custom_audits
from pacemill.quality.rules import (
    Rule,
    parse_rules,
    load_ruleset,
    scan,
    build_scorecard,
)
from pacemill.settings import Settings
from pacemill.sql_specs import build_spec_sql
from tests.comparing import assert_rows, run_duckdb
from tests.made_up import day, make_df, tokyo_noon, raw, session, step, subjects, zone

DAILY_STEPS_SCHEMA = "subject_id bigint, activity_date date, steps bigint"


def test_freshness_gate_reports_all_four_statuses(spark, given, caplog):
    ts = tokyo_noon("04-09")
    inputs = given(
        subjects=subjects(1, 2, 3, 4),
        raw_steps=[
            *[raw(step(ts), s) for s in (1, 1, 3, 4, 5)],
            raw(step(ts, 9, "PHONE"), 2),
        ],
        raw_exercise=[
            raw(session(ts, activeZoneMinutes=30), subject) for subject in (1, 3)
        ],
        raw_zone_minutes=[raw(zone(ts), 1), raw(zone(tokyo_noon("04-08")), 3)],
    )
    expected = [
        (1, 2, 30, 1, "ok", True),
        (2, 0, 0, 0, "steps_missing", False),
        (3, 1, 30, 0, "azm_missing", False),
        (4, 1, 0, 0, "zero_load", True),
    ]
    for options in (
        {"settings": Settings(day("04-10"))},
        {"expected_date": day("04-09")},
    ):
        result_df = queries.freshness_gate(spark, inputs.folder, **options)
        assert_rows(result_df.drop("expected_date"), expected)
    assert "azm_missing for 1 subjects" in caplog.text


@pytest.fixture
def scanned(spark):
    """Return a function that runs rules on 98 days ending 1 August, 14 with over 10,000 steps."""
    rows = [
        (1, day("08-01") - timedelta(n), 12_000 if n < 14 else 10_000)
        for n in range(98)
    ]
    tables = {"steps_daily": make_df(spark, DAILY_STEPS_SCHEMA, rows)}
    subjects_df = make_df(spark, "subject_id bigint", [(1,)])
    return lambda rules, scan_date="08-01": scan(
        subjects_df, tables, rules, Settings(day(scan_date))
    )


def test_score_counts_rules_not_rows(scanned):
    result_df = scanned([*load_ruleset("daily_steps"), *load_ruleset("modest_steps")])
    assert_rows(
        result_df.filter("NOT passed").select("passed_rows", "pass_ratio"),
        [(84, 84 / 98)],
    )
    failed_df = (
        build_scorecard(result_df).filter("NOT passed").select("dimension", "score")
    )
    assert_rows(failed_df, [("VALIDITY", 50.0), ("ALL", 80.0)])


@pytest.mark.parametrize(
    ("on", "failed"), [("08-03", []), ("08-04", [("recent_data",)])]
)
def test_data_goes_stale_after_two_days(scanned, on, failed):
    result_df = scanned(load_ruleset("daily_steps"), on)
    assert_rows(result_df.filter("NOT passed").select("rule_name"), failed)


def test_all_rows_with_duplicate_values_fail_uniqueness(scanned):
    json_prefix = (
        '[{"name": "u", "dimension": "U", "table": "steps_daily", "check": "unique",'
    )
    result_df = scanned(parse_rules(json_prefix + '"column": "steps"}]'))
    assert_rows(result_df, [(1, "u", "U", 98, 0, 0.0, False)])


@pytest.mark.parametrize(
    "fields", [{"check": "sorted"}, {"check": "in_set", "column": "steps"}]
)
def test_incomplete_rules_are_rejected(fields):
    with pytest.raises(ValueError, match="rule broken"):
        Rule("broken", "VALIDITY", "steps_daily", **fields)


def test_history_keeps_one_scan_per_date(scanned, warehouse):
    result_df = scanned(load_ruleset("modest_steps"))
    for scan_date in ("08-01", "08-02", "08-02"):
        history.record(
            warehouse, history.SCAN_HISTORY, result_df, Settings(day(scan_date))
        )
    dates_df = warehouse.reopen()[history.SCAN_HISTORY].select("scan_date")
    assert_rows(dates_df, [(day("08-01"),), (day("08-02"),)])


def test_non_blocking_audit_only_warns(spark, caplog):
    rows = [(1, day("04-01"), -1), (2, day("04-02"), 0), (3, day("05-01"), -1)]
    query = "SELECT subject_id FROM this_model WHERE activity_date BETWEEN :start AND :end AND "
    audits = [
        CustomAudit("negative", query + "steps < 0"),
        CustomAudit("idle", query + "steps < 1", blocking=False),
    ]
    assert_rows(
        run_custom_audits(
            make_df(spark, DAILY_STEPS_SCHEMA, rows), audits, day("04-01"), day("04-30")
        ),
        [
            ("negative", 1, True, True),
            ("idle", 1, False, True),
            ("idle", 2, False, False),
        ],
    )
    assert "audit idle: 2 violations" in caplog.text


def test_exact_profile_handles_mixed_types_and_empty_tables(spark):
    rows = [(4, 0.5, "a"), (1, None, "A"), (1, None, "a"), (10, None, None)]
    tables = {
        "full": make_df(spark, "n int, x double, text string", rows),
        "empty": spark.range(0),
    }
    assert_rows(
        profile.compute_exact_profile(tables),
        [
            ("full", "n", 4, 0.0, 0.75, 1.0, 10.0, 4.0, 1.0, 1.0, 4.0),
            ("full", "x", 4, 0.75, None, *[0.5] * 6),
            ("full", "text", 4, 0.25, 0.5, *[None] * 6),
            ("empty", "id", 0, *[None] * 8),
        ],
    )


def assert_estimate(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_quantiles(
    row, values: list, percentiles: list[int], relative_error: float
) -> None:
    values = sorted(values)
    for name, quantile in [
        (f"p{percentile}", percentile / 100) for percentile in percentiles
    ]:
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        margin = relative_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - margin <= quantile * len(values) <= max_rank + margin
        )


def test_approximate_profile_is_within_error_bounds(spark, medium_dir):
    reference_tables = {
        name: run_duckdb(build_spec_sql(name), medium_dir)
        for name in queries.SKETCHED_COLUMNS
    }
    profile_rows = queries.profile_approx(spark, medium_dir).collect()
    assert len(profile_rows) == 8
    for row in profile_rows:
        column = reference_tables[row.model][row.column_name]
        values = column.drop_null().to_pylist()
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert_estimate(row.approx_distinct, len(set(values)))
        if row.column_name == "start_time":
            assert row[5:] == (None,) * 6
        else:
            assert (row.min_value, row.max_value) == (min(values), max(values))
            assert_quantiles(row, values, [25, 50, 75, 99], 0.01)


def test_freshness_gate_still_fails_when_zone_minutes_overflow(spark, given):
    sessions = [
        raw(session(tokyo_noon("11-06"), activeZoneMinutes=n)) for n in (2**63 - 1, 5)
    ]
    steps = [raw(step(tokyo_noon("11-06")))]
    inputs = given(subjects=subjects(1), raw_steps=steps, raw_exercise=sessions)
    result_df = queries.freshness_gate(spark, inputs.folder)
    assert_rows(
        result_df.select("exercise_azm", "status", "passed"),
        [(None, "azm_missing", False)],
    )
