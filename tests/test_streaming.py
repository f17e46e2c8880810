"""Streaming results match the batch jobs, regardless of arrival order and across restarts."""

from dataclasses import replace
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from pacemill.functions.dates import date_range
from pacemill.ingest.jobs import ingest
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import seed_raw_tables
from pacemill.marts.catalog import Models
from pacemill.settings import DEFAULT_SETTINGS
from pacemill.sources.inputs import RAW_TABLES, Inputs
from pacemill.sources.warehouse import Warehouse
from pacemill.sql_specs import build_spec_sql
from pacemill.streaming import monitors, points, runs, sessions
from pacemill.streaming.runner import Feed
from tests.awkward import make_edge_case_tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_same_tables,
    rows_of,
    run_duckdb,
)
from tests.made_up import day, write_landing_files, tokyo_noon, raw, step, zone


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), "month")


@pytest.fixture
def replay(tmp_path, warehouse, stop_at_commit):
    """Stream the edge-case tables in three shuffled batches, failing before and after a commit.

    The first batch runs two days earlier, so some of its rows fall after the history window.
    """
    landing_dir = tmp_path / "landing"
    rng = Random(5)
    tables = make_edge_case_tables()
    shuffled = {
        name: rng.sample(tables[name], len(tables[name]))
        for name in (*RAW_TABLES, "ingest_runs")
    }
    source_config = Feed(str(landing_dir), files_per_batch=1)

    def run_stream(start_stream) -> Warehouse:
        write_landing_files(
            landing_dir, **{name: rows[0::3] for name, rows in shuffled.items()}
        )
        start_stream(
            replace(source_config, today=lambda: day("11-05")),
            warehouse,
            DEFAULT_SETTINGS,
        ).awaitTermination()
        for batch_index in (1, 2):
            write_landing_files(
                landing_dir,
                **{name: rows[batch_index::3] for name, rows in shuffled.items()},
            )
        for after_commit in (True, False):
            stop_at_commit(1, after=after_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_stream(
                    source_config, warehouse, DEFAULT_SETTINGS
                ).awaitTermination()
        start_stream(source_config, warehouse, DEFAULT_SETTINGS).awaitTermination()
        return warehouse.reopen()

    return run_stream


def test_deduplication_emits_one_source_row_per_key(replay, awkward_dir):
    actual_df = replay(points.stream_unique_points)[points.UNIQUE_POINTS]
    key_columns = [
        "data_type",
        "subject_id",
        "start_text",
        "heart_rate_zone",
        "start_time",
    ]
    expected_sql = (
        f"SELECT {', '.join(key_columns)} FROM ({build_spec_sql('winning_points')})"
    )
    assert_matches_sql(actual_df.select(*key_columns), expected_sql, awkward_dir)

    columns = [*key_columns, "end_time", "amount"]
    source_rows = (
        run_duckdb(build_spec_sql("amount_points"), awkward_dir)
        .select(columns)
        .to_pylist()
    )
    assert set(rows_of(actual_df, *columns)) <= {
        tuple(row.values()) for row in source_rows
    }


def test_category_minutes(replay, awkward_dir):
    expected_sql = f"""
        SELECT subject_id, activity_date, category, count(*) AS session_count,
               sum(duration_minutes)::BIGINT AS duration_minutes
        FROM ({build_spec_sql("dated_sessions")}) GROUP BY ALL"""
    actual_df = replay(sessions.stream_category_minutes)[sessions.CATEGORY_MINUTES]
    assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_day_status(replay, awkward_dir):
    actual_df = replay(monitors.stream_day_status)[monitors.DAY_STATUS]
    assert_matches_sql(actual_df, build_spec_sql("day_signals"), awkward_dir)


def test_out_of_order_runs_match_batch_ingest(spark, replay, warehouse, awkward_dir):
    inputs = Inputs(spark, awkward_dir, "month")
    batch_warehouse = inputs.warehouse()
    ingest(batch_warehouse, Pull.recorded(inputs, DEFAULT_SETTINGS), seed=inputs)

    seed_raw_tables(warehouse, inputs, DEFAULT_SETTINGS)
    fetch = partial(
        Pull.replayed, responses=inputs["api_responses"], settings=DEFAULT_SETTINGS
    )
    stream_warehouse = replay(partial(runs.stream_runs, fetch=fetch))
    assert_same_tables(stream_warehouse, batch_warehouse, RAW_TABLES)
    assert_same_tables(
        stream_warehouse,
        Models(batch_warehouse, DEFAULT_SETTINGS),
        runs.STREAM_REFRESHED_MARTS,
    )


def test_running_stream_emits_daily_total_after_day_ends(tmp_path, warehouse):
    today = [day("11-07")]
    landing_dir = tmp_path / "landing"
    write_landing_files(
        landing_dir, raw_steps=[raw(step(tokyo_noon("11-07"), 3))], raw_zone_minutes=[]
    )
    source_config = Feed(
        str(landing_dir), every="200 milliseconds", today=lambda: today[0]
    )
    query = points.stream_daily_totals(source_config, warehouse, DEFAULT_SETTINGS)
    try:
        query.processAllAvailable()
        assert warehouse.reopen()[points.DAILY_TOTALS].isEmpty()
        today[0] = day("11-08")
        write_landing_files(landing_dir, raw_steps=[raw(step(tokyo_noon("11-08"), 4))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.reopen()[points.DAILY_TOTALS], [("steps", 1, day("11-07"), 3, 1)]
    )


def test_late_data_retracts_overload_alert(tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    april_dates = date_range(day("04-01"), day("04-28"))
    spike_rows = [
        raw(zone(tokyo_noon(date), 10 if date.day <= 21 else 20))
        for date in april_dates
    ]
    late_rows = [raw(zone(tokyo_noon("04-02"), 70, "VIGOROUS"))]
    for rows, expected_alerts in (
        (spike_rows, [(1, day("04-28"), 1.6, 20.0, 12.5, 1)]),
        (late_rows, []),
    ):
        write_landing_files(
            landing_dir, raw_zone_minutes=rows, raw_steps=[], raw_exercise=[]
        )
        monitors.stream_overload_alerts(
            Feed(str(landing_dir)), warehouse, DEFAULT_SETTINGS
        ).awaitTermination()
        assert_rows(warehouse.reopen()[monitors.OVERLOAD_ALERTS], expected_alerts)


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_live_totals_count_all_points_regardless_of_batch_size(
    tmp_path, warehouse, files_per_batch
):
    landing_dir = tmp_path / "landing"
    dates = ["10-01", "10-13", "11-07", "04-01"]
    write_landing_files(
        landing_dir,
        raw_zone_minutes=[
            raw(zone(tokyo_noon("11-07"), 4)),
            raw(zone("2036-01-01T00:00:00Z")),
        ],
    )
    for date in dates:
        write_landing_files(
            landing_dir,
            raw_steps=[
                raw(step(tokyo_noon(date), 9)),
                raw(step(tokyo_noon(dates[0]), 9)),
            ],
        )
    source_config = Feed(str(landing_dir), files_per_batch)
    points.stream_live_totals(
        source_config, warehouse, DEFAULT_SETTINGS
    ).awaitTermination()
    assert_rows(
        warehouse.reopen()[points.LIVE_TOTALS].drop("subject_id"),
        [("load", day("11-07"), 4, 1), *[("steps", day(date), 9, 1) for date in dates]],
    )
