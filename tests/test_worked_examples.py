"""Test named queries on a small dataset against hand-calculated results."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from pacemill.cli import discover_queries
from pacemill.functions.dates import date_range
from tests.comparing import assert_rows, rows_of
from tests.made_up import day, tokyo_noon, raw, session, step, write_tables, zone

STRENGTH_TYPE = "STRENGTH_TRAINING"
MODELS = ("top", "mid", "twin", "low", "lone")
FAILED_RULE = {"rule": {"dimension": "VALIDITY", "column": "steps"}, "passRatio": 0.5}


def at(month_day: str, hours: int = 0) -> datetime:
    return datetime.fromisoformat(tokyo_noon(month_day)) + timedelta(hours=hours)


def make_scan_job(
    job_id: int, started_at: datetime, result: dict | None, state="SUCCEEDED"
) -> tuple:
    return (
        job_id,
        1,
        started_at,
        json.dumps({"state": state, "dataQualityResult": result}),
    )


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a query runner for a shared dataset. Subject 1 has a daily load of 10 from 5 October,
    then 38 on 1 November, and only steps on 5 November. Subject 2 has no data."""
    daily_loads = {date: 10 for date in date_range(day("10-05"), day("10-31"))} | {
        day("11-01"): 38
    }
    power_walk_fields = {"active": "1200s", "activeZoneMinutes": 10}
    rules = [
        {"passed": True},
        FAILED_RULE | {"passedCount": "1", "evaluatedCount": 2},
        {},
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("story"),
        subjects=[(1, None, at("11-01")), (2, None, at("11-05"))],
        raw_zone_minutes=[
            raw(zone(tokyo_noon(date), load), loaded_at=at(f"{date:%m-%d}", 24))
            for date, load in daily_loads.items()
        ],
        raw_steps=[
            *[raw(step(tokyo_noon("11-01"), 900), loaded_at=at("11-02"))] * 2,
            raw(step(tokyo_noon("11-01"), 900), loaded_at=at("11-04", 12)),
            raw(step(tokyo_noon("11-05"), 50), loaded_at=at("11-06")),
        ],
        raw_exercise=[
            raw(session(tokyo_noon("10-26"), seconds=600)),
            raw(session(tokyo_noon("11-02"), seconds=1259, **power_walk_fields)),
            raw(
                session(
                    tokyo_noon("11-01"),
                    STRENGTH_TYPE,
                    name="gym",
                    edited=tokyo_noon("11-03"),
                    caloriesKcal=90,
                )
            ),
            raw(
                session(
                    tokyo_noon("10-31"),
                    STRENGTH_TYPE,
                    name="gym",
                    edited=tokyo_noon("10-31"),
                    caloriesKcal=80,
                )
            ),
        ],
        week_picks=[(7, 1, None, None)],
        scan_jobs=[
            make_scan_job(1, at("10-27"), {"passed": True, "score": 100}),
            *[make_scan_job(2, at("11-04"), {"score": 50, "rules": rules})] * 2,
            make_scan_job(3, at("11-05"), {}),
            make_scan_job(4, at("11-05", 1), {"passed": True, "score": 100}, "FAILED"),
            make_scan_job(5, at("11-06"), None),
        ],
        dag_models=[(f'"{name}"', "FULL", f"{name}.sql") for name in MODELS],
        dag_edges=[
            ("feed", "`top`"),
            *[('"top"', child) for child in ("mid", "mid", "twin")],
            ("feed", "twin"),
            ("mid", "export"),
            ("export", "low"),
            ("low", "low"),
        ],
        dag_changes=[(1, "mid.sql"), (1, "notes.md"), (2, "unknown.sql")],
    )
    return lambda query_name: discover_queries()[query_name](spark, input_dir)


def test_scan_verdicts(answer):
    assert_rows(
        answer("quality_verdict"),
        [
            (1, 1, "pass", 100.0, 0),
            (2, 1, "fail", 50.0, 2),
            (3, 1, "fail", None, 0),
            (4, 1, "error", None, 0),
            (5, 1, "error", None, 0),
        ],
    )
    assert_rows(
        answer("quality_failed_rules"),
        [
            (2, 2, 1, "VALIDITY", "steps", "", 0.5, 1, 2),
            (2, 3, 1, "?", "(table)", "", 0.0, 0, 0),
        ],
    )
    assert_rows(
        answer("scan_error_streaks"), [(1, 1, 1, 12, 7, 3), (2, 0, 0, 14, 14, 14)]
    )


def test_week_comparison(answer):
    # On 5 November the 7-day load is 58 and the 28-day load is 268: ACWR = 4 * 58 / 268 = 0.87.
    expected_minutes = (0, 10, -10, 20, 0, 20, 30, 0, 30, 0, 0, 0, 50, 10, 40)
    assert_rows(
        answer("compare_weeks"),
        [
            (
                7,
                1,
                day("11-01"),
                day("10-25"),
                *expected_minutes,
                38,
                70,
                -32,
                0.87,
                None,
                None,
            )
        ],
    )
    weekday_rows = rows_of(
        answer("compare_exercise_by_weekday"), "week_id", "dow", "category", "minutes"
    )
    assert len(weekday_rows) == 56 and [row for row in weekday_rows if row[-1]] == [
        ("A", "Mon", "power_walk", 20),
        ("A", "Sun", "strength", 30),
        ("B", "Mon", "walk", 10),
    ]
    expected_ratios = [1.27, 1.18, 1.08, 0.98, 0.87, None, None]
    assert_rows(
        answer("compare_load_by_weekday").select(
            "week_id", "day_offset", "load", "acwr"
        ),
        [
            ("A", offset, 0 if offset else 38, ratio)
            for offset, ratio in enumerate(expected_ratios)
        ]
        + [("B", offset, 10, None) for offset in range(7)],
    )


def test_weekly_kpis_and_summary(answer):
    kpi_rows = rows_of(answer("week_kpi"))
    assert len(kpi_rows) == 52 and [row for row in kpi_rows if row[-1]] == [
        (1, day("10-25"), 2, "2026-10-25 〜 10-31", 10, 0, 0, 0, 10),
        (1, day("11-01"), 1, "2026-11-01 〜 11-07", 0, 20, 30, 0, 50),
    ]
    summary_by_key = {row[:2]: row[2:] for row in rows_of(answer("week_summary"))}
    assert len(summary_by_key) == 16
    assert summary_by_key[1, "Sun"] == (day("11-01"), 0, 0, 30, 0, 30, 38, 1.27)
    assert summary_by_key[1, "Sat"] == (day("11-07"), 0, 0, 0, 0, 0, 0, None)
    assert summary_by_key[1, "Total"] == (None, 0, 20, 30, 0, 50, 38, None)


def test_freshness_history_and_sync_gaps(answer):
    assert_rows(
        answer("freshness_history"),
        [
            (1, day("11-02"), day("11-05"), "steps_missing", 3),
            (1, day("11-06"), day("11-07"), "steps_missing", 1),
            (2, day("11-05"), day("11-07"), "steps_missing", 2),
        ],
    )
    assert_rows(answer("sync_gaps"), [(1, day("11-03"), day("11-04"), 2)])


def test_daily_overview(answer):
    assert_rows(
        answer("daily_overview").filter(
            "activity_date BETWEEN '2026-10-31' AND '2026-11-03'"
        ),
        [
            (1, day("10-31"), None, None, 10, None),
            (1, day("11-01"), 900, 30, 38, 4 * 98 / 308),
            (1, day("11-02"), None, 20, 0, 4 * 88 / 298),
            (1, day("11-03"), None, None, 0, 4 * 78 / 288),
        ],
    )


def test_edit_history_and_late_arrivals(answer):
    first_edit_at, second_edit_at = (
        at(date).astimezone(UTC).replace(tzinfo=None) for date in ("10-31", "11-03")
    )
    assert_rows(
        answer("exercise_edit_history"),
        [
            (
                1,
                "gym",
                1,
                first_edit_at,
                second_edit_at,
                day("10-31"),
                STRENGTH_TYPE,
                80.0,
                False,
            ),
            (
                1,
                "gym",
                2,
                second_edit_at,
                None,
                day("11-01"),
                STRENGTH_TYPE,
                90.0,
                True,
            ),
        ],
    )
    assert_rows(
        answer("late_arrival_profile").filter("data_type != 'exercise'"),
        [
            ("steps", 1, 3, 1, 0.75, False),
            ("steps", 4, 1, 1, 1.0, True),
            ("active_zone_minutes", 1, 28, 1, 1.0, False),
        ],
    )


def test_lineage_handles_siblings_non_model_nodes_and_self_loops(answer):
    assert_rows(
        answer("change_impact"),
        [
            (1, "top", False, True, False, ""),
            (1, "mid", True, False, False, "top"),
            (1, "low", False, False, True, "low"),
        ],
    )
    assert_rows(
        answer("model_lineage_depth"),
        [
            ("top", 1, False, 3),
            ("mid", 2, False, 1),
            ("twin", 2, False, 0),
            ("low", None, True, 0),
            ("lone", 0, False, 0),
        ],
    )
    assert_rows(
        answer("model_source_lineage"),
        [
            ("top", "feed", 1),
            ("mid", "feed", 2),
            ("twin", "feed", 1),
            ("low", "feed", 4),
        ],
    )
