"""Tests for ACWR, streaks and dashboard reports against hand-calculated results."""

from datetime import timedelta

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pacemill.functions.dates import date_range, in_week
from pacemill.marts import queries as marts
from pacemill.marts.catalog import Models, with_dependants
from pacemill.reports import queries as reports
from pacemill.reports import trends, weekly
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.made_up import (
    EARLY_ARRIVAL,
    day,
    tokyo_noon,
    raw,
    session,
    step,
    subjects,
    zone,
)

MAY_SETTINGS = Settings(day("05-01"))


@pytest.fixture
def ramp(given) -> Models:
    """Subject 1 doubles their load in the fourth week and then rests; subject 2 has only steps."""
    april_dates = date_range(day("04-01"), day("04-28"))
    inputs = given(
        subjects=subjects(1, 2, 3),
        raw_zone_minutes=[
            raw(zone(tokyo_noon(date), 10 if date.day <= 21 else 20))
            for date in april_dates
        ],
        raw_steps=[
            raw(step(tokyo_noon("04-30"))),
            *[raw(step(tokyo_noon(date)), subject=2) for date in april_dates],
        ],
    )
    return Models(inputs, MAY_SETTINGS).pin("acwr_daily")


def test_acwr_is_null_during_warmup_and_counts_rest_days_as_zero(ramp):
    acwr_df = ramp["acwr_daily"]
    assert_rows(
        acwr_df.filter(
            "subject_id = 1 AND day(activity_date) NOT BETWEEN 2 AND 26"
        ).drop("subject_id"),
        [
            (day("04-01"), 10, 10.0, 10.0, None),
            (day("04-27"), 20, 130 / 7, 330 / 27, None),
            (day("04-28"), 20, 20.0, 12.5, 1.6),
            (day("04-29"), 0, 120 / 7, 340 / 28, 120 * 4 / 340),
            (day("04-30"), 0, 100 / 7, 330 / 28, 100 * 4 / 330),
        ],
    )
    counts_df = acwr_df.groupBy("subject_id").agg(count("*"), count("acwr"))
    assert_rows(counts_df, [(1, 30, 3), (2, 28, 0)])


def test_weekly_load_and_acwr_axis_limits(ramp):
    subjects_df = ramp["subjects"]
    acwr_df = ramp["acwr_daily"]
    week_start = day("04-26")
    weekly_df = weekly.week_load(subjects_df, acwr_df, MAY_SETTINGS)
    assert weekly_df.count() == 3 * 26
    assert_rows(
        weekly_df.filter(col("week_start") == week_start).drop("week_start"),
        [(1, 60, 1.41, 1.21), (2, 0, None, None), (3, 0, None, None)],
    )
    assert_rows(
        trends.compute_acwr_axis_limit(subjects_df, acwr_df, in_week(week_start)),
        [(1, 1.6, 1.76), (2, None, 1.7), (3, None, 1.7)],
    )


def test_strength_streaks(given):
    def make_strength_sessions(subject: int, weekly_counts: list[int]) -> list[tuple]:
        return [
            raw(
                session(
                    tokyo_noon(day("04-05") + timedelta(weeks=week)),
                    "STRENGTH_TRAINING",
                ),
                subject,
            )
            for week, session_count in enumerate(weekly_counts)
            for _ in range(session_count)
        ]

    rows = (
        make_strength_sessions(1, [3, 4, 3, 0, 3, 3])
        + make_strength_sessions(2, [3, 4, 3, 0, 3, 3])
        + make_strength_sessions(3, [3])
    )
    walks = [
        raw(session(tokyo_noon(date)), subject)
        for subject in (2, 4)
        for date in ("04-01", "05-17")
    ]
    models = Models(
        given(subjects=subjects(1, 2, 3, 4), raw_exercise=rows + walks),
        DEFAULT_SETTINGS,
    )

    assert_rows(models["strength_streak"], [(1, 2, 3), (2, 0, 3), (3, 1, 1), (4, 0, 0)])
    summary_df = (
        models["strength_weekly"]
        .groupBy("subject_id")
        .agg(count("*"), F.max("active_days"))
    )
    assert_rows(summary_df, [(1, 6, 1), (2, 7, 1), (3, 1, 1)])


def test_exercise_daily_truncates_minutes_per_session_and_writes_mart(
    spark, given, tmp_path
):
    inputs = given(
        raw_exercise=[raw(session(tokyo_noon("04-10"), seconds=90)) for _ in range(2)]
    )
    marts.exercise_daily(spark, inputs.folder, root=str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path))["exercise_daily"]
    assert_rows(stored_df, [(1, day("04-10"), "Walking", 2, None, None)])


def test_mean_steps_excludes_days_without_a_value(spark, given):
    amounts = {"04-06": 4000, "04-08": "n/a", "04-12": 8000}
    inputs = given(
        raw_steps=[
            raw(step(tokyo_noon(date), amount)) for date, amount in amounts.items()
        ]
    )
    assert_rows(
        reports.steps_weekly(spark, inputs.folder), [(1, day("04-06"), 6000.0, 12000)]
    )


def test_daily_steps_use_home_time_zone_only_when_valid(spark, given):
    time_zones = [
        "America/New_York",
        "EST",
        "Asia/Kathmandu",
        "-05:00",
        "PST",
        "SystemV/EST5",
    ]
    steps_by_start = {
        "2026-07-01T04:30:00Z": 1,
        "2026-07-01T18:14:59Z": 10,
        "2026-07-01T18:15:00Z": 100,
    }
    inputs = given(
        subjects=[
            (subject, time_zone, EARLY_ARRIVAL)
            for subject, time_zone in enumerate(time_zones)
        ],
        raw_steps=[
            raw(step(*point), subject)
            for subject in range(6)
            for point in steps_by_start.items()
        ],
    )
    assert_rows(
        marts.steps_daily_home_zone(spark, inputs.folder).drop("subject_id"),
        [
            (day("07-01"), "America/New_York", 111),
            (day("06-30"), "EST", 1),
            (day("07-01"), "EST", 110),
            (day("07-01"), "Asia/Kathmandu", 11),
            (day("07-02"), "Asia/Kathmandu", 100),
            *[(day("07-01"), "Asia/Tokyo", 1), (day("07-02"), "Asia/Tokyo", 110)] * 3,
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.acwr_trend,
        reports.steps_trend,
        reports.steps_weekly,
        reports.strength_trend,
        reports.strength_weekly_trend,
    ],
)
def test_trends_are_sorted_by_subject_and_date(spark, small_dir, query):
    keys = [tuple(row[:2]) for row in query(spark, small_dir).collect()]
    assert keys and keys == sorted(keys)


def test_user_sql_binds_typed_parameters_and_leaves_no_temp_views(spark, given):
    inputs = given(
        raw_steps=[raw(step(tokyo_noon("04-10"), 7)), raw(step(tokyo_noon("04-11"), 9))]
    )
    sql = (
        "SELECT steps, typeof(:day), :word FROM Steps_Daily WHERE activity_date = :day"
    )
    parameters = {"day": day("04-11"), "word": "'; DROP {this}"}
    result_df = reports.sql_over_marts(
        spark, inputs.folder, text=sql, parameters=parameters
    )
    assert not spark.catalog.tableExists("steps_daily")
    assert_rows(result_df, [(9, "date", "'; DROP {this}")])


def test_user_sql_supports_ctes_and_order_by_but_rejects_ddl(spark, given):
    input_dir = given(
        raw_steps=[raw(step(tokyo_noon(f"04-1{n}"), n)) for n in range(3)]
    ).folder
    sql = """WITH days AS (SELECT * FROM steps_daily WHERE steps::string RLIKE '[0-9]{1}')
              SELECT steps FROM days ORDER BY steps DESC;"""
    assert reports.sql_over_marts(spark, input_dir, text=sql).collect() == [
        (2,),
        (1,),
        (0,),
    ]
    with pytest.raises(ParseException):
        reports.sql_over_marts(spark, input_dir, text="DROP TABLE accounts")


def test_dependants_are_resolved_transitively():
    assert with_dependants(["strength_weekly"]) == [
        "strength_weekly",
        "strength_streak",
    ]
    assert with_dependants(["dated_steps"]) == ["steps_daily", "acwr_daily"]
