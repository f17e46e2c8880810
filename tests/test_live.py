"""Tests for live ingestion: failure isolation, aborted runs, non-blocking backoff and resuming."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from pacemill.ingest.jobs import ingest_live
from pacemill.ingest.live import LiveFetch
from pacemill.ingest.queries import backfill_plan
from pacemill.ingest.raw_tables import seed_raw_tables
from pacemill.plans.repair import FAILURES, PLAN, repair_gaps
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.api import RateLimit, ApiResponse
from tests.comparing import assert_rows
from tests.made_up import day, tokyo_noon, make_ingest_run, step

UNTHROTTLED = RateLimit(requests_per_second=1e9, connections=1)


@pytest.fixture
def api(tmp_path):
    """Yield a spy transport factory and a function returning requests sent since its last call."""
    log_path = tmp_path / "requests"
    log_path.touch()

    def make_transport(handler):
        def transport(request):
            with log_path.open("a") as request_log:
                request_log.write(
                    f"{request.subject_id}:{request.civil_day.day}{request.page_token or ''} "
                )
            return handler(request)

        return transport

    with log_path.open() as request_log:
        yield make_transport, lambda: request_log.read().split()


def test_failure_aborts_only_the_affected_run(given, warehouse, api):
    def handle_request(request):
        if request.subject_id == 1:
            raise KeyError("no token")
        if request.subject_id == 2 and request.civil_day.day == 5:
            return ApiResponse(401, None, '{"error": {"message": "expired"}}')
        return ApiResponse(403 if request.civil_day.day == 4 else 200, None, "{}")

    make_transport, read_new_requests = api
    runs_df = given(ingest_runs=[make_ingest_run(n, subject=n) for n in (1, 2, 3)])[
        "ingest_runs"
    ]
    rate_limit = replace(UNTHROTTLED, windows_per_step=2)
    pull = LiveFetch(warehouse, runs_df, DEFAULT_SETTINGS).finish(
        make_transport(handle_request), rate_limit
    )
    assert read_new_requests() == ["1:4", "2:4", "2:5", "3:4", "3:5", "3:6"]
    assert_rows(
        pull.failures().select("subject_id", "outcome", "reason", "api_message"),
        [
            (1, "fail", "no_answer", None),
            (2, "skip", "refused", None),
            (2, "fail", "refused", "expired"),
            (3, "skip", "refused", None),
        ],
    )


def test_throttled_page_is_retried_without_blocking_other_runs(given, warehouse, api):
    def handle_request(request):
        if request.subject_id == 1:
            return ApiResponse(429, "9" * 18)
        if request.page_token and request.attempt == 1:
            return ApiResponse(429, "600")
        has_more = (request.subject_id, request.civil_day.day, request.page_token) == (
            2,
            5,
            None,
        )
        return ApiResponse(200, None, json.dumps({"nextPageToken": "b" * has_more}))

    make_transport, read_new_requests = api
    runs_df = given(ingest_runs=[make_ingest_run(n, subject=n) for n in (1, 2, 3)])[
        "ingest_runs"
    ]
    sleep_durations = []
    rate_limit = replace(
        UNTHROTTLED,
        windows_per_step=2,
        sleep=sleep_durations.append,
        clock=lambda: 1000.0,
    )
    fetch_steps = LiveFetch(warehouse, runs_df, DEFAULT_SETTINGS).steps(
        make_transport(handle_request), rate_limit
    )
    assert [(read_new_requests(), sum(sleep_durations)) for _ in fetch_steps] == [
        (["1:4", "2:4", "2:5", "2:5b", "3:4", "3:5"], 0),
        (["3:6"], 0),
        (["2:5b", "2:6"], 600),
    ]


def test_restart_keeps_completed_days_and_fetches_only_pending_days(
    given, warehouse, api
):
    bodies = {
        n: json.dumps({"dataPoints": [step(tokyo_noon(f"11-0{n}"))]}) for n in (4, 5, 6)
    }
    make_transport, read_new_requests = api
    transport = make_transport(
        lambda request: ApiResponse(200, None, bodies[request.civil_day.day])
    )
    job_args = (
        given(ingest_runs=[make_ingest_run(1)])["ingest_runs"],
        transport,
        DEFAULT_SETTINGS,
    )

    ingest_live(
        warehouse, *job_args, replace(UNTHROTTLED, seconds_per_step=-1), max_steps=1
    )
    assert read_new_requests() == ["1:4"]
    assert_rows(warehouse.reopen()["raw_steps"].select("civil_date"), [(day("11-04"),)])

    ingest_live(warehouse.reopen(), *job_args, UNTHROTTLED)
    completed_snapshot = warehouse.reopen()
    assert (
        read_new_requests() == ["1:5", "1:6"]
        and completed_snapshot["raw_steps"].count() == 3
    )
    ingest_live(warehouse.reopen(), *job_args, UNTHROTTLED)
    assert (
        read_new_requests() == []
        and warehouse.reopen().version == completed_snapshot.version
    )


def test_gap_repair_fetches_days_in_subject_timezone(spark, given, warehouse, api):
    # Tokyo's 6 November runs from 07:00 on the 5th to 07:00 on the 6th in Los Angeles.
    enrolled_at = datetime(2026, 11, 6, tzinfo=UTC)
    inputs = given(
        subjects=[(1, "America/Los_Angeles", enrolled_at), (2, None, enrolled_at)]
    )
    points_by_day = {
        5: step("2026-11-05T20:00:00Z", 30),
        6: step("2026-11-06T14:00:00Z", 4),
    }
    points_by_day[5]["steps"]["interval"]["civilStartTime"]["date"]["day"] = 5

    def handle_request(request):
        data_points = (
            [points_by_day[request.civil_day.day]]
            if request.data_type == "steps"
            else []
        )
        return ApiResponse(
            200 if request.subject_id == 1 else 404,
            None,
            json.dumps({"dataPoints": data_points}),
        )

    def fetch(runs_df):
        return LiveFetch(warehouse, runs_df, DEFAULT_SETTINGS).finish(
            make_transport(handle_request), UNTHROTTLED
        )

    make_transport, read_new_requests = api
    seed_raw_tables(warehouse, inputs, DEFAULT_SETTINGS)
    for expected_request_count in (9, 0):
        assert_rows(
            repair_gaps(
                warehouse,
                inputs["subjects"],
                fetch,
                DEFAULT_SETTINGS,
                DEFAULT_SETTINGS.run_start,
            ),
            [
                (1, day("11-06"), "steps_missing", "zero_load", 6, 6, 34, None),
                (2, day("11-06"), "steps_missing", "steps_missing", 3, 0, None, None),
            ],
        )
        assert len(read_new_requests()) == expected_request_count
    assert_rows(warehouse[FAILURES].select("subject_id", "status_code"), [(2, 404)] * 3)
    assert warehouse[PLAN].dtypes == inputs["ingest_runs"].dtypes
    assert_rows(backfill_plan(spark, inputs.folder), warehouse[PLAN])
