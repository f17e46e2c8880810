"""Test CLI commands end to end: argument parsing, output tables and exit codes."""

import json
from pathlib import Path

import pytest

from pacemill.cli import STREAMS, main, discover_queries
from pacemill.sources.api import ApiResponse
from pacemill.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.made_up import (
    day,
    write_landing_files,
    tokyo_noon,
    raw,
    response,
    make_ingest_run,
    step,
    subjects,
)


def answering(point: dict):
    body = json.dumps({"dataPoints": [point]})
    return lambda request: ApiResponse(
        200, None, body if request.data_type == "steps" else "{}"
    )


SEVEN_STEPS = answering(step(tokyo_noon("11-06"), 7))


@pytest.fixture
def pacemill(given):
    """Return a CLI runner over a two-subject dataset in which only the first has step data."""
    inputs = given(
        subjects=subjects(1, 2),
        raw_steps=[
            raw(step(tokyo_noon("11-05"), 5)),
            raw(step(tokyo_noon("11-06"), 6)),
        ],
        ingest_runs=[make_ingest_run(1, lookback=1)],
        api_responses=[response(1, day("11-06"), step(tokyo_noon("11-06"), 8))],
    )
    common_args = ["--data", inputs.folder, "--run-date", "2026-11-07"]
    return lambda *arguments: main([*map(str, arguments), *common_args])


def test_build_to_export_workflow(spark, pacemill, tmp_path):
    marts_dir, public_dir, report_dir, output_dir = (
        tmp_path / name for name in ("marts", "public", "report", "out")
    )
    assert (
        pacemill("build", "--warehouse", marts_dir, "--history-start", "2026-11-06")
        == 0
    )
    assert pacemill("refresh", "--warehouse", marts_dir, "--start", "2026-11-05") == 0
    assert (
        pacemill(
            "diff", "acwr_daily", "--warehouse", marts_dir, "--out", tmp_path / "diff"
        )
        == 0
    )
    diff_df = spark.read.parquet(str(tmp_path / "diff")).select(
        "activity_date", "status"
    )
    assert_rows(diff_df, [(day("11-05"), "right_only")])
    assert pacemill("deploy", "acwr_daily", "--warehouse", marts_dir) == 0
    assert pacemill("scan", "--warehouse", marts_dir) == 0
    assert pacemill("profile", "steps_daily", "--warehouse", marts_dir) == 0
    assert pacemill("publish", "--warehouse", marts_dir, "--to", public_dir) == 0
    assert pacemill("export", "--warehouse", public_dir, "--to", report_dir) == 0

    query = "SELECT sum(steps) FROM steps_daily NATURAL JOIN acwr_daily WHERE activity_date <= :end"
    assert pacemill("sql", query, "--warehouse", report_dir, "--out", output_dir) == 0
    assert_rows(spark.read.parquet(str(output_dir)), [(11,)])


def test_load_replay_and_ingest_write_raw_tables(spark, pacemill, tmp_path):
    warehouse_dir = tmp_path / "raw"
    batch_path = tmp_path / "batch.json"
    batch_path.write_text(
        json.dumps({"subject_id": 3, "raw": "{}", "loaded_at": tokyo_noon("11-01")})
    )
    assert pacemill("load", "steps", batch_path, "--warehouse", warehouse_dir) == 0
    assert pacemill("replay", "--warehouse", warehouse_dir) == 0
    options = [
        "--transport",
        f"{__name__}:SEVEN_STEPS",
        "--started-at",
        tokyo_noon("11-07"),
    ]
    assert (
        pacemill("ingest", "--warehouse", warehouse_dir, "--lookback-days", 1, *options)
        == 0
    )

    raw_steps_df = Warehouse(spark, str(warehouse_dir))["raw_steps"]
    counts_df = raw_steps_df.selectExpr(
        "subject_id", "get_json_object(raw, '$.steps.count')"
    )
    assert_rows(counts_df, [(1, "7"), (2, "7"), (3, None)])


def test_daily_job_publishes_data_from_api(spark, pacemill, tmp_path):
    options = ["--transport", f"{__name__}:SEVEN_STEPS", "--out", tmp_path / "out"]
    assert pacemill("daily", "--root", tmp_path, *options) == 0
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(result_df.select("status", "steps"), [("published", 7)] * 2)


def test_stream_stops_after_processing_available_data(spark, pacemill, tmp_path):
    write_landing_files(
        tmp_path, raw_steps=[raw(step(tokyo_noon("11-06"), 9))], raw_zone_minutes=[]
    )
    warehouse_dir = tmp_path / "totals"
    assert (
        pacemill(
            "stream",
            "daily_totals",
            "--landing",
            tmp_path,
            "--warehouse",
            warehouse_dir,
        )
        == 0
    )
    assert_rows(
        Warehouse(spark, str(warehouse_dir))["daily_totals"].select("total"), [(9,)]
    )


def test_exit_codes_report_freshness_and_audit_failures(pacemill, tmp_path, capsys):
    assert pacemill("freshness") == 1
    assert "steps_missing" in capsys.readouterr().out

    audit_path = tmp_path / "few_steps.sql"
    audit_path.write_text(
        "SELECT * FROM this_model WHERE steps < 6 AND activity_date >= :start"
    )
    assert pacemill("audit", "steps_daily", audit_path) == 1
    assert pacemill("audit", "steps_daily", audit_path, "--warn-only") == 0
    assert pacemill("audit", "steps_daily", audit_path, "--start", "2026-11-06") == 0


def test_settings_are_passed_to_named_queries(spark, pacemill, tmp_path):
    assert (
        pacemill("query", "steps_trend", "--step-goal", 6, "--out", tmp_path / "out")
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(result_df.select("steps", "meets_goal"), [(5, False), (6, True)])


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "nope"],
        ["freshness", "--lookback-days", 0],
        ["freshness", "--time-zone", "Moon"],
    ],
)
def test_invalid_arguments_are_rejected(pacemill, arguments):
    with pytest.raises(SystemExit, match="2"):
        pacemill(*arguments)


def test_every_query_and_stream_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name
        for name in [*discover_queries(), *STREAMS]
        if f"| `{name}` |" not in docs_text
    ] == []
