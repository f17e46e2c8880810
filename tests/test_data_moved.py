"""Tests for the shuffles, scans, JSON parsing and writes that jobs perform."""

import re
from dataclasses import replace
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from pacemill.ingest.jobs import ingest
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import seed_raw_tables
from pacemill.ingest.replace import WINDOW_LOG_TABLE
from pacemill.marts.catalog import MARTS
from pacemill.operators import joins
from pacemill.plans import incremental
from pacemill.plans.build import audit_and_commit, write_marts
from pacemill.plans.refresh import sync_marts
from pacemill.plans.repair import repair_gaps
from pacemill.quality.audits import find_mart_violations
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.batch_files import read_batch, write_batch
from pacemill.sources.warehouse import Warehouse
from pacemill.streaming import monitors, points
from pacemill.streaming.runner import Feed
from tests.comparing import assert_rows, get_physical_plan
from tests.made_up import (
    day,
    make_df,
    write_landing_files,
    tokyo_noon,
    raw,
    response,
    make_ingest_run,
    session,
    step,
    subjects,
    zone,
)

DAILY_STEPS_SCHEMA = "subject_id bigint, activity_date date, steps bigint"


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each warehouse table."""
    plans = {}
    original_write = DataFrameWriter.parquet
    explain_lock = Lock()

    def spy_write(writer, path, **options):
        with explain_lock:
            plans[path.split("/")[-2]] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def count_downstream_shuffles(plan: str, node: str) -> int:
    """Count the shuffles downstream of the first ``node`` in a physical plan."""
    lines = plan[: plan.index(node) + len(node)].splitlines()
    shuffles, depth = 0, len(plan)
    for line in reversed(lines):
        if (indent := re.search("[A-Z]", line + "A").start()) < depth:
            shuffles = shuffles + ("- Exchange " in line)
            depth = indent
    return shuffles


def test_retained_raw_rows_are_not_shuffled(given, warehouse, written):
    inputs = given(
        raw_steps=[raw(step(tokyo_noon("11-06")), subject) for subject in (1, 2)],
        ingest_runs=[make_ingest_run(7, lookback=1)],
        api_responses=[response(7, day("11-06"), step(tokyo_noon("11-06")))],
    )
    ingest(warehouse, Pull.recorded(inputs, DEFAULT_SETTINGS), seed=inputs)
    assert_rows(
        warehouse["raw_steps"].select("subject_id", "run_id"), [(1, 7), (2, None)]
    )
    assert count_downstream_shuffles(written["raw_steps"], "FileScan") == 0


def test_window_outcomes_use_one_shuffle_and_report_failure_reasons(given):
    # The error response is synthetic.
    error_response = response(
        1, day("11-06"), status=401, body='{"error": {"message": "expired"}}'
    )
    inputs = given(
        ingest_runs=[make_ingest_run(1, lookback=1), make_ingest_run(2, lookback=2)],
        api_responses=[error_response],
    )
    pull = Pull.recorded(inputs, DEFAULT_SETTINGS)
    assert (
        count_downstream_shuffles(get_physical_plan(pull.outcomes), "Scan ExistingRDD")
        == 1
    )
    assert_rows(
        pull.failures().select(
            "run_id", "civil_day", "page_no", "reason", "api_message"
        ),
        [
            (1, day("11-06"), 1, "refused", "expired"),
            (2, day("11-05"), 1, "no_answer", None),
        ],
    )


def test_window_without_response_blocks_later_windows(given):
    requested_windows = [(1, "11-04"), (1, "11-06"), (2, "11-05"), (2, "11-06")]
    responses = [
        response(run_id, day(month_day)) for run_id, month_day in requested_windows
    ]
    responses += [
        response(3, day("11-04"), status=403),
        response(3, day("11-05"), next_token="b"),
    ]
    inputs = given(
        ingest_runs=[make_ingest_run(n) for n in (1, 2, 3)], api_responses=responses
    )
    assert_rows(
        Pull.recorded(inputs, DEFAULT_SETTINGS).finished.select(
            "run_id", "civil_day", "outcome"
        ),
        [(1, day("11-04"), "load"), (3, day("11-04"), "skip")],
    )


def test_batch_files_are_compressed(spark, given, tmp_path):
    rows = [raw(step(tokyo_noon("04-02"), amount)) for amount in range(500)]
    batch_df = given(raw_steps=rows)["raw_steps"]
    batch_dir = tmp_path / "batch"
    write_batch(batch_df, str(batch_dir))
    stored_bytes = sum(file.stat().st_size for file in batch_dir.glob("part-*"))
    assert stored_bytes * 5 < sum(len(payload) for _, _, payload, _ in rows)
    assert_rows(read_batch(spark, str(batch_dir)), batch_df)


def test_alert_stream_parses_json_only_on_ingest(tmp_path, warehouse, written):
    landing_dir = tmp_path / "landing"
    start = tokyo_noon("04-02")
    steps, zones, sessions = (
        [raw(make_point(start))] for make_point in (step, zone, session)
    )
    write_landing_files(
        landing_dir, raw_steps=steps, raw_zone_minutes=zones, raw_exercise=sessions
    )
    monitors.stream_overload_alerts(
        Feed(str(landing_dir)), warehouse, DEFAULT_SETTINGS
    ).awaitTermination()
    assert written["raw_steps"].count("from_json(") == 1
    for mart in ("steps_daily", "load_daily", "exercise_daily"):
        assert (
            "from_json(" not in written[mart] and warehouse.reopen()[mart].count() == 1
        )


def test_daily_totals_shuffle_payloads_once_to_write_and_once_to_deduplicate(
    tmp_path, warehouse, written, monkeypatch
):
    # The broadcast limit fits one key, so a day with two affected subjects exceeds it.
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 30)
    landing_dir = tmp_path / "landing"
    days = ("04-02", "04-03")
    first_batch = {
        (subject, month_day): 7 for subject in (1, 2, 3) for month_day in days
    }
    second_batch = {(1, days[0]): 5, (2, days[0]): 9, (3, days[1]): 6}
    for batch in (first_batch, second_batch):
        rows = [
            raw(step(tokyo_noon(month_day), amount), subject)
            for (subject, month_day), amount in batch.items()
        ]
        write_landing_files(landing_dir, raw_steps=rows * 2, raw_zone_minutes=[])
        points.stream_daily_totals(
            Feed(str(landing_dir)), warehouse, DEFAULT_SETTINGS
        ).awaitTermination()

    min_amounts = {
        key: min(amount, second_batch.get(key, amount))
        for key, amount in first_batch.items()
    }
    assert_rows(
        warehouse.reopen()[points.DAILY_TOTALS],
        [
            ("steps", subject, day(month_day), amount, 1)
            for (subject, month_day), amount in min_amounts.items()
        ],
    )
    assert (
        count_downstream_shuffles(
            written[points.COPIES_TABLES[points.DAILY_TOTALS]], "Scan ExistingRDD"
        )
        == 1
    )


def test_null_audit_uses_predicate_pushdown_and_finds_null_dates(
    spark, given, warehouse, written
):
    step_rows = [raw(step(tokyo_noon("04-01"))), raw(step(tokyo_noon("04-02"), None))]
    write_marts(
        warehouse, given(subjects=subjects(1), raw_steps=step_rows), DEFAULT_SETTINGS
    )
    assert_rows(audit_and_commit(warehouse).select("period_start"), [(day("04-02"),)])
    assert "PushedFilters: [IsNull(steps)]" in written["audit_violations"]

    invalid_rows = [(1, None, 5), (None, day("04-03"), None), (1, day("04-01"), 7)]
    warehouse.append("steps_daily", make_df(spark, DAILY_STEPS_SCHEMA, invalid_rows))
    violations_df = audit_and_commit(warehouse)
    assert_rows(violations_df, find_mart_violations(warehouse))
    assert violations_df.count() == 4


@pytest.mark.parametrize(("grain", "scans"), [("day", 0), ("month", 1)])
def test_replace_dates_scans_only_partially_overwritten_partitions(
    spark, tmp_path, written, grain, scans
):
    warehouse = Warehouse(spark, str(tmp_path), grain)
    first_date = day("04-01")
    second_date = day("04-02")
    retained_rows = [(1, day("04-03"), 3), (1, None, 4)]
    existing_df = make_df(
        spark,
        DAILY_STEPS_SCHEMA,
        [(1, first_date, 1), (1, second_date, 2), *retained_rows],
    )
    warehouse.write("steps", existing_df, "activity_date")

    duplicate_rows = [(None, first_date, 5)] * 2
    incoming_df = make_df(
        spark, DAILY_STEPS_SCHEMA, [*duplicate_rows, (2, None, 6), (2, day("04-03"), 7)]
    )
    warehouse.replace_dates(
        "steps", incoming_df, "activity_date", [first_date, second_date]
    )
    assert_rows(warehouse["steps"], duplicate_rows + retained_rows)
    assert written["steps"].count("FileScan") == scans


def test_repair_rescans_only_changed_raw_partitions(
    given, warehouse, written, monkeypatch
):
    # The broadcast limit fits one key, so days both within and over the limit are evaluated.
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 30)
    settings = replace(DEFAULT_SETTINGS, history_start=day("11-04"))
    # The malformed payload is synthetic.
    invalid_rows = [raw("{broken"), raw(step(tokyo_noon("11-05")), None)]
    other_platform_rows = [raw(step(tokyo_noon("11-05"), platform="OTHER"))] * 2
    inputs = given(
        subjects=subjects(1, 2, 2, None),
        raw_steps=[raw(step(tokyo_noon("11-04"))), *other_platform_rows, *invalid_rows],
        raw_exercise=[raw(session(tokyo_noon("11-04"), activeZoneMinutes=9))],
        ingest_runs=[make_ingest_run(7, lookback=2), make_ingest_run(8, 2, lookback=1)],
        api_responses=[
            response(7, day("11-05"), step(tokyo_noon("11-05"), 5)),
            response(7, day("11-06"), step(tokyo_noon("11-06"), 6)),
            response(8, day("11-06"), step(tokyo_noon("11-06"), 8)),
        ],
    )
    seed_raw_tables(warehouse, inputs, settings)
    sync_marts(warehouse, settings, inputs["subjects"])
    fetch = Pull.recorded(inputs, settings).answering
    repair_args = (warehouse, inputs["subjects"], fetch, settings, settings.run_start)

    report_df = repair_gaps(*repair_args)
    assert "FileScan" not in written["raw_steps_changes"]
    raw_scans = re.findall(r"FileScan parquet \S*raw#.*", get_physical_plan(report_df))
    assert raw_scans and all(
        re.search(r"activity_date#\d+ (=|IN) ", scan) for scan in raw_scans
    )
    assert_rows(
        report_df.filter("subject_id = 1").select(
            "activity_date", "new_status", "steps"
        ),
        [
            (day("11-04"), "azm_missing", 100),
            (day("11-05"), "zero_load", 5),
            (day("11-06"), "zero_load", 6),
        ],
    )
    assert_rows(warehouse[WINDOW_LOG_TABLE].select("deleted_rows"), [(2,), (0,), (0,)])
    # A resumed repair evaluates every gap day against the full raw tables.
    assert_rows(report_df, repair_gaps(*repair_args))


def test_acwr_update_reads_lookback_and_existing_rows_in_one_scan(
    spark, warehouse, monkeypatch
):
    mart = MARTS["acwr_daily"]
    schema = "subject_id bigint, activity_date date, load bigint"
    existing_rows = [(1, day("03-05"), 7), (1, day("04-01"), 3), (2, day("04-01"), 4)]
    existing_rows += [(None, day("04-01"), 5)]
    for name in mart.inputs:
        warehouse.write(name, make_df(spark, schema, existing_rows))
    warehouse.write(mart.name, mart.build(warehouse, DEFAULT_SETTINGS), "activity_date")
    new_rows = [(1, day("04-02"), 9), (1, day("04-02"), 9), (None, day("04-03"), None)]
    changed_keys_df = warehouse.append(
        "load_daily", make_df(spark, schema, new_rows)
    ).drop("load")

    plans = []
    original_checkpoint = type(changed_keys_df).checkpoint

    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(changed_keys_df), "checkpoint", spy_checkpoint)
    incremental.update_acwr(warehouse, mart.name, changed_keys_df, DEFAULT_SETTINGS)
    assert_rows(warehouse[mart.name], mart.build(warehouse, DEFAULT_SETTINGS))
    # Only the ACWR mart is partitioned here, so only its scans list `activity_date` after `write`.
    assert (
        len(
            re.findall(
                r"FileScan parquet \S*load#\S*write#\d+,activity_date", str(plans)
            )
        )
        == 1
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 30])
def test_late_run_joins_window_log_once_for_all_raw_tables(
    given, warehouse, written, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    subject_by_run = {6: None, 7: 1, 8: 1, 9: None}
    inputs = given(
        ingest_runs=[
            make_ingest_run(n, subject, lookback=1)
            for n, subject in subject_by_run.items()
        ],
        api_responses=[
            response(n, day("11-06"), *[step(tokyo_noon("11-06"), n)] * 2)
            for n in subject_by_run
        ],
    )
    for run_filter in ("run_id >= 8", "run_id < 8"):
        runs_df = inputs["ingest_runs"].filter(run_filter)
        ingest(
            warehouse, Pull.replayed(runs_df, inputs["api_responses"], DEFAULT_SETTINGS)
        )
    stored_df = warehouse["raw_steps"].select("subject_id", "run_id")
    assert_rows(stored_df, [(1, 8), (None, 9), (None, 6)] * 2)
    assert "started_on" not in written["raw_steps"]
