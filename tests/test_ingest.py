"""Tests for overwriting fetched days, resuming ingestion and loading batch files."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import pairwise
from operator import itemgetter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, get_json_object

from pacemill.ingest import queries
from pacemill.ingest.jobs import backfill, ingest, pull_days
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import INPUT_COLUMNS, union_raw_tables, load_files
from pacemill.ingest.replace import WINDOW_LOG_TABLE, summarize_window_log
from pacemill.ingest.windows import WINDOW_KEY, fetch_windows, plan_runs
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.api import RateLimit, ApiResponse
from pacemill.sources.batch_files import write_batch
from pacemill.sources.inputs import RAW_TABLES, Inputs
from pacemill.sources.payloads import STEPS
from pacemill.sql_specs import build_spec_sql
from tests.comparing import assert_rows, assert_same_tables, rows_of, run_duckdb
from tests.made_up import (
    TODAY_ARRIVAL,
    day,
    tokyo_noon,
    raw,
    response,
    make_ingest_run,
    step,
    subjects,
)


def read_stored_steps(warehouse) -> list[tuple]:
    step_count = get_json_object("raw", "$.steps.count").cast("int")
    return rows_of(
        warehouse.reopen()["raw_steps"].select("subject_id", "civil_date", step_count)
    )


def test_default_run_fetches_three_days_and_requires_yesterday(given):
    late_evening_utc = datetime(2026, 4, 9, 23, tzinfo=UTC)
    runs_df = plan_runs(
        given(subjects=subjects(1))["subjects"], late_evening_utc, "steps"
    )
    assert_rows(
        fetch_windows(runs_df, DEFAULT_SETTINGS).select(
            "civil_day", "window_no", "skippable"
        ),
        [(day("04-07"), 1, True), (day("04-08"), 2, True), (day("04-09"), 3, False)],
    )


@pytest.mark.parametrize("arguments", [{"data_type": "sleep"}, {"lookback_days": 0}])
def test_invalid_arguments_are_rejected_before_any_request(given, warehouse, arguments):
    with pytest.raises(ValueError):
        pull_days(
            warehouse,
            given()["subjects"],
            pytest.fail,
            DEFAULT_SETTINGS,
            TODAY_ARRIVAL,
            **arguments,
        )
    assert warehouse.reopen().version == 0


def test_ingest_overwrites_fetched_days_and_is_idempotent(given, warehouse):
    inputs = given(
        raw_steps=[
            *[
                raw(step(tokyo_noon(month_day), 1))
                for month_day in ("11-04", "11-05", "11-06")
            ],
            raw({"steps": {"count": 2}}),
            raw(step(tokyo_noon("11-05"), 3), subject=2),
        ],
        ingest_runs=[make_ingest_run(1)],
        api_responses=[
            response(1, day("11-04"), step(tokyo_noon("11-04"), 99), next_token="more"),
            response(1, day("11-04"), token="more", status=403),
            response(1, day("11-05")),
            response(
                1,
                day("11-06"),
                step(tokyo_noon("11-06"), 4),
                step(tokyo_noon("11-06"), 4),
            ),
        ],
    )
    ingest(warehouse, Pull.recorded(inputs, DEFAULT_SETTINGS), seed=inputs)
    assert_rows(
        read_stored_steps(warehouse),
        [
            (1, day("11-04"), 1),
            *[(1, day("11-06"), 4)] * 2,
            (1, None, 2),
            (2, day("11-05"), 3),
        ],
    )
    assert_rows(
        summarize_window_log(warehouse[WINDOW_LOG_TABLE]), [("steps", 2, 1, 2, 2)]
    )

    ingest(warehouse.reopen(), Pull.recorded(inputs, DEFAULT_SETTINGS), seed=inputs)
    assert warehouse.reopen().version == warehouse.version


def test_wait_seconds_is_null_on_overflow(spark, given):
    make_throttled_response = partial(
        response, 1, day("11-06"), status=429, retry_after=str(2**63 - 1)
    )
    input_dir = given(
        ingest_runs=[
            make_ingest_run(1, lookback=2),
            make_ingest_run(2, lookback=2),
            make_ingest_run(3, lookback=0),
        ],
        api_responses=[
            response(1, day("11-05")),
            make_throttled_response(attempt=1),
            make_throttled_response(attempt=2),
            response(1, day("11-06"), attempt=3, next_token="more"),
            response(1, day("11-06"), token="more"),
            response(2, day("11-05"), status=429, retry_after="7"),
        ],
    ).folder
    pages_df = queries.fetch_pages(spark, input_dir).filter("run_id = 1")
    assert_rows(pages_df.select("tries", "wait_seconds"), [(1, 0), (3, None), (1, 0)])
    assert_rows(
        queries.ingest_run_status(spark, input_dir).select(
            "status", "requests", "wait_seconds"
        ),
        [("complete", 5, None), ("failed", 1, 7), ("rejected", 0, 0)],
    )


def test_ingest_matches_sequential_delete_and_append_per_window(spark, awkward_dir):
    def collect_spec_rows(name: str) -> list[dict]:
        return run_duckdb(build_spec_sql(name), awkward_dir).to_pylist()

    get_key = itemgetter("subject_id", "data_type", "civil_date")
    row_counts = Counter(map(get_key, collect_spec_rows("raw_points")))
    points = collect_spec_rows("fetched_points")
    expected_log = []
    for window in sorted(collect_spec_rows("loaded_windows"), key=itemgetter("turn")):
        deleted_count = row_counts.pop(
            get_key(window | {"civil_date": window["civil_day"]}), 0
        )
        inserted_keys = [
            get_key(point) for point in points if point["turn"] == window["turn"]
        ]
        row_counts.update(inserted_keys)
        expected_log.append(
            (*itemgetter(*WINDOW_KEY)(window), deleted_count, len(inserted_keys))
        )

    inputs = Inputs(spark, awkward_dir, "month")
    warehouse = inputs.warehouse()
    ingest(warehouse, Pull.recorded(inputs, DEFAULT_SETTINGS), seed=inputs)
    stored_df = union_raw_tables(warehouse, DEFAULT_SETTINGS).select(
        "subject_id", "data_type", "civil_date"
    )
    assert_rows(stored_df, row_counts.elements())
    loaded_df = warehouse[WINDOW_LOG_TABLE].filter("outcome = 'load'")
    assert_rows(
        loaded_df.select(*WINDOW_KEY, "deleted_rows", "inserted_rows"), expected_log
    )


def test_late_arriving_run_does_not_overwrite_newer_run(given, warehouse):
    target_range = {"start": day("11-01"), "end": day("11-02")}
    inputs = given(
        ingest_runs=[
            make_ingest_run(1, **target_range),
            make_ingest_run(2, at=TODAY_ARRIVAL - timedelta(2), **target_range),
        ],
        api_responses=[
            response(1, day("11-01"), step(tokyo_noon("11-01"), 10)),
            response(
                2, day("11-01"), step(tokyo_noon("11-01"), 20), {"steps": {"count": 21}}
            ),
        ],
    )
    for run_id in (1, 2):
        run_df = inputs["ingest_runs"].filter(col("run_id") == run_id)
        ingest(
            warehouse, Pull.replayed(run_df, inputs["api_responses"], DEFAULT_SETTINGS)
        )
    assert_rows(read_stored_steps(warehouse), [(1, day("11-01"), 10), (1, None, 21)])


def test_resumed_backfill_matches_uninterrupted_ingest(
    spark, awkward_dir, stop_at_commit
):
    inputs = Inputs(spark, awkward_dir, "month")
    pull = Pull.recorded(inputs, DEFAULT_SETTINGS)
    baseline = inputs.warehouse()
    interrupted = inputs.warehouse()
    ingest(baseline, pull)

    # Interrupt the second step after it deletes and appends its days, but before it commits.
    with pytest.raises(stop_at_commit(2)):
        backfill(interrupted, pull, days_per_step=1)
    assert (
        0
        < interrupted.reopen()[WINDOW_LOG_TABLE].count()
        < baseline[WINDOW_LOG_TABLE].count()
    )
    assert backfill(interrupted.reopen(), pull, max_steps=0) > 0
    for _ in range(2):
        assert backfill(interrupted.reopen(), pull) == 0

    assert interrupted.reopen().version == 2
    assert_same_tables(interrupted.reopen(), baseline, RAW_TABLES)


def test_pagination_detects_cycle_in_long_token_chain(given):
    tokens = [None, *map(str, range(2, 3001)), "1500"]
    pages = [
        response(1, day("11-06"), token=a, next_token=b) for a, b in pairwise(tokens)
    ]
    pull = Pull.recorded(
        given(ingest_runs=[make_ingest_run(1, lookback=1)], api_responses=pages),
        DEFAULT_SETTINGS,
    )
    expected = [(page_no, page[0], False) for page_no, page in enumerate(pages, 1)]
    expected.append((3001, None, True))
    assert_rows(pull.pages.select("page_no", "response_id", "is_loop"), expected)


def test_unnest_points_preserves_numeric_precision(spark, given):
    points = [
        '{"huge": 1e400, "fine": [12345678901234567.5, -0.10E-2, 98765432109876543210]}',
        r'{"1.5": "\\", "text": "\" 2.50 e", "ok": true}',
        "0.1234567890123456789012345678901234567890123",
    ]
    page = response(1, day("11-06"), body=f'{{"dataPoints": [{", ".join(points)}]}}')
    inputs = given(ingest_runs=[make_ingest_run(1, lookback=1)], api_responses=[page])
    unnested_rows = rows_of(
        queries.unnest_points(spark, inputs.folder), "point_no", "raw"
    )
    parse = partial(json.loads, parse_float=Decimal)
    assert [parse(payload) for _, payload in unnested_rows] == list(map(parse, points))


def test_unnest_points_preserves_full_payloads(spark, awkward_dir):
    actual = queries.unnest_points(spark, awkward_dir).toArrow()
    expected = run_duckdb(build_spec_sql("fetched_points"), awkward_dir).select(
        actual.column_names
    )

    def normalise_rows(table) -> list[tuple]:
        rows = [list(row.values()) for row in table.to_pylist()]
        return [
            (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
        ]

    assert actual.num_rows > 100
    assert_rows(normalise_rows(actual), normalise_rows(expected))


def test_live_pull_stores_responses_and_resumes_without_refetching(given, warehouse):
    pages = {
        None: [step(tokyo_noon("11-06"), 5)],
        "second": [step("2026-11-06T04:00:00Z", 6)],
    }

    def stub_transport(request):
        if request.subject_id == 2:
            return ApiResponse(503)
        next_token = None if request.page_token else "second"
        body = {"dataPoints": pages[request.page_token], "nextPageToken": next_token}
        return ApiResponse(200, None, json.dumps(body))

    def fail_on_request(request):
        raise AssertionError(f"asked again for {request}")

    subjects_df = given(subjects=subjects(1, 2))["subjects"]
    options = {
        "data_type": "steps",
        "lookback_days": 1,
        "limit": RateLimit(sleep=lambda _: None),
    }
    for transport in (stub_transport, fail_on_request):
        statuses_df = pull_days(
            warehouse.reopen(),
            subjects_df,
            transport,
            DEFAULT_SETTINGS,
            TODAY_ARRIVAL,
            **options,
        )
        assert_rows(
            statuses_df.select("subject_id", "status", "requests", "wait_seconds"),
            [(1, "complete", 2, 0), (2, "failed", 5, 155)],
        )
        assert_rows(
            read_stored_steps(warehouse), [(1, day("11-06"), 5), (1, day("11-06"), 6)]
        )


def test_batch_file_round_trip_is_lossless(given, warehouse, tmp_path):
    # The edge-case payloads are synthetic.
    payloads = [
        '{"a": "\\"\\\\"}',
        "",
        "line\nbreak\r\t\0",
        "さんぽ 😅" + chr(0x2028),
        "null",
    ]
    rows = [
        (1, name, payload, TODAY_ARRIVAL.replace(microsecond=7))
        for payload in payloads
        for name in (None, "")
    ]
    batch_df = given(raw_steps=[*rows, raw(step(tokyo_noon("04-02")))])["raw_steps"]
    write_batch(batch_df, str(tmp_path / "batch"))
    for _ in range(2):
        load_files(warehouse, {STEPS: str(tmp_path / "batch")}, DEFAULT_SETTINGS)

    stored_df = warehouse.reopen()["raw_steps"]
    assert_rows(stored_df.select(*INPUT_COLUMNS), batch_df.union(batch_df))
    assert_rows(
        stored_df.groupBy("civil_date").count(), [(None, 20), (day("04-02"), 2)]
    )


def test_malformed_batch_file_aborts_load(warehouse, tmp_path):
    # The truncated record is synthetic.
    (tmp_path / "batch.json").write_text(
        '{"subject_id": 1, "raw": "{}"}\n{"subject_id": 2, "ra'
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_files(warehouse, {STEPS: str(tmp_path / "batch.json")}, DEFAULT_SETTINGS)
    assert "raw_steps" not in warehouse.reopen()
