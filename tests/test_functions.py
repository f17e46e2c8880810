"""Tests for value parsing, date arithmetic and rounding."""

import json
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from pacemill.functions import dates, measures, parsing
from pacemill.operators.documents import build_string_schema, with_parsed_json
from pacemill.settings import Settings
from pacemill.sources.payloads import EXERCISE, may_start_between
from tests.comparing import assert_rows, rows_of
from tests.made_up import day, make_df, tokyo_noon, session, step


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
        assert_rows(
            df.select("given", column_fn(F.col("given")).alias("got")), cases.items()
        )

    return assert_cases


def test_parses_integers(check):
    valid_cases = {"12": 12, "-0": 0, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        None,
        "",
        " 12",
        "12\n",
        "+12",
        "12.0",
        "1e2",
        "1,204",
        "１２",
        str(2**63),
    ]
    check(parsing.to_integer, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_numbers_and_durations(check):
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "0x10", "1d", "1.5 "]
    )
    check(
        parsing.to_number,
        "string",
        {"12": 12.0, "-1.5": -1.5, "2.5E3": 2500.0} | invalid_cases,
    )
    check(
        parsing.to_seconds,
        "string",
        {"1800s": 1800.0, "95.500s": 95.5, "s": None, "5m": None},
    )


def test_parses_timestamps(check):
    valid_cases = {
        "2026-04-01T15:00:00Z": datetime(2026, 4, 1, 15),
        "2026-04-02T00:00:00+09:00": datetime(2026, 4, 1, 15),
        "2026-04-01T15:00:00.123456999Z": datetime(2026, 4, 1, 15, 0, 0, 123456),
    }
    invalid_inputs = [
        "2026-04-01",
        "2026-04-01T15:00:00",
        "2026-04-01 15:00:00Z",
        "2026-04-01T15:00:60Z",
        "2026-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    check(parsing.to_instant, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_strips_quotes_from_identifiers(check):
    identifiers = ['"p"."d"."t"', "`p`.`d`.`t`", '"p".`d`.t', "p.d.t"]
    check(parsing.unquoted, "string", dict.fromkeys(identifiers, "p.d.t"))


def test_local_date_changes_at_local_midnight(check):
    cases = {
        "2026-04-01T14:59:59.999999Z": day("04-01"),
        "2026-04-01T15:00:00Z": day("04-02"),
        "1969-12-31T14:59:59.5Z": date(1969, 12, 31),
    }
    check(
        lambda col: dates.local_date(parsing.to_instant(col), "Asia/Tokyo"),
        "string",
        cases,
    )


def test_monday_and_sunday_week_boundaries(check):
    check(
        dates.monday_of,
        "date",
        {day("04-05"): day("03-30"), day("04-06"): day("04-06")},
    )
    check(
        dates.sunday_of,
        "date",
        {day("04-05"): day("04-05"), day("04-04"): day("03-29")},
    )
    check(dates.week_label, "date", {day("05-31"): "2026-05-31 〜 06-06"})


def test_latest_week_contains_yesterday():
    assert Settings(day("04-12")).latest_week == day("04-05")
    assert Settings(day("04-13")).latest_week == day("04-12")
    assert Settings(day("11-07")).week_cutoff == datetime(2026, 11, 1, tzinfo=UTC)


def test_rounds_half_away_from_zero_despite_float_error(check):
    cases = {
        1.005: 1.01,
        1.005 - 1e-12: 1.01,
        1.004999: 1.0,
        -0.125: -0.13,
        0.0: 0.0,
        None: None,
    }
    check(lambda col: measures.round_half_up(col, 2), "double", cases)


def test_acwr_zone_bounds_are_inclusive(check):
    cases = {
        0.79: "under",
        0.8 - 1e-12: "optimal",
        1.3 + 1e-12: "optimal",
        1.31: "elevated",
    }
    check(
        measures.acwr_zone,
        "double",
        cases | {1.5 + 1e-12: "elevated", 1.51: "over", None: None},
    )


def test_total_is_null_on_overflow(spark):
    df = make_df(
        spark, "key int, amount bigint", [(1, 2**62)] * 3 + [(2, 5), (2, None)]
    )
    assert_rows(df.groupBy("key").agg(measures.total("amount")), [(1, None), (2, 5)])


def test_total_is_independent_of_row_order(spark):
    amounts = [2**63 - 1, 5, -10]
    rows = [
        (key, n)
        for key, values in enumerate([amounts, amounts[::-1], amounts[:2]])
        for n in values
    ]
    grouped = (
        make_df(spark, "key int, amount bigint", [*rows, (3, None)])
        .coalesce(1)
        .groupBy("key")
    )
    assert_rows(
        grouped.agg(measures.total_or_zero("amount")),
        [(0, 9223372036854775802), (1, 9223372036854775802), (2, None), (3, 0)],
    )


def test_json_parsing_rejects_wrapper_injection(spark):
    # The injection payloads are synthetic.
    df = make_df(
        spark, "raw string", [('{"a": 1}],"closed":true}',), ('{"a": 1}],"seal":0}',)]
    )
    parsed_df = with_parsed_json(df, "raw", build_string_schema(["a"]), "point")
    assert_rows(parsed_df.select("point"), [(None,)] * 2)


def test_payload_is_parsed_iff_it_is_a_valid_json_object(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    # Fuzz with every truncation and many random corruptions of a synthetic data point.
    rng = Random(0)
    valid_json = json.dumps(session(tokyo_noon("04-01"), steps="12", caloriesKcal=1.5))
    payloads = {valid_json[:length] for length in range(len(valid_json) + 1)} | {
        valid_json + valid_json,
        f"[{valid_json}]",
    }
    for _ in range(5000):
        offset = rng.randrange(len(valid_json) + 1)
        fragment = rng.choice([*"\"'{}[],:\\x\n0", "", "NaN"])
        payloads.add(
            valid_json[:offset] + fragment + valid_json[offset + rng.randrange(3) :]
        )

    schema = build_string_schema(
        path for field in EXERCISE.fields.values() for path in field.paths
    )
    parsed_df = with_parsed_json(
        make_df(spark, "raw string", zip(payloads)), "raw", schema, "point"
    )
    expected = [(payload, is_json_object(payload)) for payload in payloads]
    assert_rows(parsed_df.select("raw", F.col("point").isNotNull()), expected)


def test_type_mismatch_does_not_affect_other_fields(spark):
    df = make_df(spark, "raw string", [('{"a": [1], "B": "x", "b": 12}',)])
    parsed_df = with_parsed_json(
        df, "raw", build_string_schema(["a.deep", "b"]), "point"
    )
    assert_rows(parsed_df.select("point.a.deep", "point.b"), [(None, "12")])


def test_date_prefilter_handles_utc_offsets_and_unicode_escapes(spark):
    same_day_starts = [
        "2026-04-30T03:00:00-12:00",
        "2026-05-02T04:59:00+14:00",
        tokyo_noon("05-01"),
    ]
    payloads = [json.dumps(step(start)) for start in same_day_starts]
    escaped_payload = payloads[-1].replace("2026", "202" + "\\" + "u0036", 2)
    df = make_df(
        spark,
        "raw string",
        zip([*payloads, escaped_payload, json.dumps(step(tokyo_noon("05-09")))]),
    )
    matched_rows = rows_of(df.filter(may_start_between(day("05-01"), day("05-01"))))
    assert_rows(matched_rows, zip([*payloads, escaped_payload]))
