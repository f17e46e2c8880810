"""Tests for deduplication, exercise classification and payload validation."""

import json
from collections import Counter
from contextlib import suppress
from random import Random

from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.inputs import Inputs, ArrivalWindowView
from pacemill.staging import points, queries
from pacemill.staging.sessions import (
    CURRENT_SESSIONS,
    upsert_sessions,
    get_latest_session_versions,
)
from pacemill.staging.validation import QUARANTINE, validate_payloads
from tests.comparing import assert_rows, get_physical_plan
from tests.made_up import (
    EARLY_ARRIVAL,
    LATE_ARRIVAL,
    day,
    tokyo_noon,
    raw,
    session,
    step,
    zone,
)

START_TIME = tokyo_noon("04-10")


def test_keeps_latest_session_version_and_treats_null_names_as_one_key(spark, given):
    edit_times = {1: "2026-04-10T19:00:00+09:00", 2: "2026-04-10T11:00:00Z", 3: None}
    versions = [
        session(START_TIME, name="a", edited=ts, steps=steps)
        for steps, ts in edit_times.items()
    ]
    unnamed_sessions = [
        session(START_TIME, steps=steps) | {"name": None} for steps in (8, 7)
    ]
    inputs = given(
        raw_exercise=[
            *map(raw, versions + unnamed_sessions),
            raw(versions[0], subject=2),
        ]
    )
    assert_rows(
        queries.stage_exercise(spark, inputs.folder).select(
            "subject_id", "point_name", "steps"
        ),
        [(1, "a", 2), (1, None, 7), (2, "a", 1)],
    )


def test_deduplicates_steps_by_subject_and_raw_start_time(spark, given):
    step_without_start = step(START_TIME)
    del step_without_start["steps"]["interval"]["startTime"]
    duplicates = [
        step(START_TIME, 120),
        step(START_TIME, 120),
        step(START_TIME, 130),
        step(START_TIME, 1, "AAA"),
        step_without_start,
    ]
    alternate_format_step = step("2026-04-10T03:00:00.000Z", "5")
    inputs = given(
        raw_steps=[
            *map(raw, [*duplicates, alternate_format_step]),
            raw(step(START_TIME, 9), subject=2),
        ]
    )
    assert_rows(
        queries.stage_steps(spark, inputs.folder).select("subject_id", "steps"),
        [(1, 120), (1, 5), (2, 9)],
    )


def test_zone_minutes_deduplication_key_includes_zone(spark, given):
    inputs = given(
        raw_zone_minutes=[
            raw(zone(START_TIME, 1)),
            raw(zone(START_TIME, 2, "VIGOROUS")),
        ]
        * 2
    )
    assert_rows(
        queries.stage_zone_minutes(spark, inputs.folder).select("value"), [(1,), (2,)]
    )


def test_classifies_exercise_sessions(spark, given):
    cases = [
        ("STRENGTH_TRAINING", "1800s", 30, "strength"),
        ("WALKING", "1800s", 15, "power_walk"),
        ("WALKING", "1800s", 14, "walk"),
        ("WALKING", "0s", 1, "power_walk"),
        ("WALKING", "1800s", None, "walk"),
        ("WALKING", None, 5, "walk"),
        ("RUNNING", "1800s", 30, "other"),
        (None, "1800s", 30, "other"),
    ]
    rows = [
        raw(
            session(
                START_TIME,
                exercise_type,
                name=str(i),
                active=duration,
                activeZoneMinutes=minutes,
            )
        )
        for i, (exercise_type, duration, minutes, _) in enumerate(cases)
    ]
    classified_df = queries.classify_exercise(spark, given(raw_exercise=rows).folder)
    expected = [(str(i), case[-1]) for i, case in enumerate(cases)]
    assert_rows(classified_df.select("point_name", "category"), expected)


def test_duration_is_truncated_toward_zero_and_assigned_to_start_date(spark, given):
    sessions = [
        session("2026-04-01T14:50:00Z", seconds=1800),
        session("2026-04-01T15:00:50Z", seconds=80),
        session(START_TIME, seconds=-90),
    ]
    inputs = given(raw_exercise=list(map(raw, sessions)))
    classified_df = queries.classify_exercise(spark, inputs.folder)
    assert_rows(
        classified_df.select("activity_date", "duration_minutes"),
        [(day("04-01"), 30), (day("04-02"), 1), (day("04-10"), -1)],
    )


def test_session_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    cutoff = DEFAULT_SETTINGS.week_cutoff
    warehouse = inputs.warehouse(str(tmp_path))
    late_batch = ArrivalWindowView(inputs, since=cutoff)
    early_batch = ArrivalWindowView(inputs, before=cutoff)
    for batch in (late_batch, early_batch, late_batch):
        paths_before = warehouse.paths()
        actions_df = upsert_sessions(
            warehouse,
            get_latest_session_versions(batch["raw_exercise"], DEFAULT_SETTINGS),
        )

    assert_rows(actions_df.select("action").distinct(), [("ignored",)])
    assert warehouse.paths() == paths_before
    assert_rows(
        warehouse[CURRENT_SESSIONS].select(*points.SESSION_COLUMNS),
        queries.stage_exercise(spark, awkward_dir),
    )


def test_invalid_rows_are_quarantined_unchanged_with_error_codes(given, warehouse):
    # The truncated JSON is synthetic test data.
    truncated_row = raw('{"steps": {"cou')
    negative_row = raw(step(START_TIME, -5, platform=None))
    counts_df = validate_payloads(
        given(raw_steps=[truncated_row, negative_row, raw(step(START_TIME))]), warehouse
    )
    assert_rows(
        warehouse.reopen()[QUARANTINE].select("raw", "problems"),
        [
            (truncated_row[2], ["invalid_json"]),
            (negative_row[2], ["bad_amount", "missing_key"]),
        ],
    )
    problems = ("invalid_json", "bad_amount", "missing_key", "none")
    assert_rows(counts_df, [("steps", 1, problem, 1) for problem in problems])


def test_field_census_counts_each_leaf_once_per_row(spark, given):
    nested_json = '{"a": {"b": [{"c": 1}, {"c": 2.5}, {"c": "3"}, [null], {}]}, "A": true, "e": []}'
    # The invalid payloads are synthetic test data.
    invalid_payloads = ['{"x": 1} trailing', '[{"x": 1}]', '{"x": NaN}']
    inputs = given(
        raw_steps=[
            raw(nested_json),
            raw('{"A": false}', loaded_at=LATE_ARRIVAL),
            *map(raw, invalid_payloads),
        ],
        raw_exercise=[raw("{}")],
    )
    early_ts = EARLY_ARRIVAL.replace(tzinfo=None)
    late_ts = LATE_ARRIVAL.replace(tzinfo=None)
    assert_rows(
        queries.payload_field_census(spark, inputs.folder),
        [
            ("steps", "a.b[].c", "number", 1, early_ts, early_ts),
            ("steps", "a.b[].c", "string", 1, early_ts, early_ts),
            ("steps", "a.b[][]", "null", 1, early_ts, early_ts),
            ("steps", "A", "boolean", 2, early_ts, late_ts),
        ],
    )


def test_field_census_matches_json_parser_and_aggregates_before_python_udf(
    spark, given
):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def extract_leaves(value, path: str) -> set:
        if isinstance(value, tuple):
            return {
                leaf
                for name, child in value
                for leaf in extract_leaves(child, f"{path}.{name}")
            }
        if isinstance(value, list):
            return {
                leaf for child in value for leaf in extract_leaves(child, f"{path}[]")
            }
        return {(path[1:], json_types[type(value)])}

    # Fuzz a synthetic payload with random corruptions, and add one very deeply nested payload.
    base_json = r'{"a\u0041\"": [-10.5e3, "x\\", {"7": "\": 1"}, [true]], "": {"": 0, "b" : null}}'
    rng = Random(1)
    payloads = [base_json[:length] for length in range(len(base_json) + 1)]
    for _ in range(4000):
        position = rng.randrange(len(base_json) + 1)
        replacement = rng.choice([*'"{}[],:\\x\n0-.e ', ""])
        payloads.append(
            base_json[:position]
            + replacement
            + base_json[position + rng.randrange(3) :]
        )
    expected = Counter({("deep" + "[]" * 30_000, "number"): 1})
    for payload in payloads:
        with suppress(ValueError):
            parsed = json.loads(payload, object_pairs_hook=tuple)
            expected.update(
                extract_leaves(parsed, "") if isinstance(parsed, tuple) else []
            )
    payloads.append('{"deep":' + "[" * 30_000 + "1" + "]" * 30_000 + "}")

    census_df = queries.payload_field_census(
        spark, given(raw_steps=list(map(raw, payloads))).folder
    )
    counts_df = census_df.select("field_path", "json_type", "raw_rows")
    assert_rows(counts_df, [(*leaf, row_count) for leaf, row_count in expected.items()])
    _, udf_input_plan = get_physical_plan(census_df).split("EvalPython")
    assert "Exchange" in udf_input_plan and "partial_count" in udf_input_plan


def test_walk_just_below_threshold_is_not_power_walk(spark, given):
    rows = [
        raw(
            session(
                tokyo_noon("05-01"),
                name=duration,
                active=duration,
                activeZoneMinutes=10,
            )
        )
        for duration in ("1200s", "1200.000001s")
    ]
    classified_df = queries.classify_exercise(spark, given(raw_exercise=rows).folder)
    assert_rows(
        classified_df.select("point_name", "category"),
        [("1200s", "power_walk"), ("1200.000001s", "walk")],
    )
