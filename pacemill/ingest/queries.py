"""Named ingest queries. Each takes a Spark session and the input table directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from pacemill.ingest import windows
from pacemill.ingest.gaps import plan_backfill_runs, get_gap_windows
from pacemill.ingest.jobs import backfill, ingest, ingest_live
from pacemill.ingest.live import LiveFetch
from pacemill.ingest.pages import get_requested_pages
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import union_raw_tables, seed_raw_tables
from pacemill.ingest.replace import (
    LOAD_ORDER_COLUMNS,
    STORED_DAY_KEY,
    count_replaced_rows,
)
from pacemill.ingest.windows import WINDOW_KEY
from pacemill.operators.joins import union_all
from pacemill.operators.series import join_to_grid
from pacemill.quality.freshness import find_failing_days
from pacemill.session import materialize
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.api import RateLimit
from pacemill.sources.inputs import Inputs
from pacemill.sources.payloads import parse_common_fields
from pacemill.sources.recording import Unrecorded, create_replay_transport

# Replaying recorded responses needs no throttling or backoff.
NO_RATE_LIMIT = RateLimit(requests_per_second=float("inf"), backs_off=False)


def fetch_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the one-day fetch windows derived from each run's arguments."""
    runs = Inputs(spark, data_dir)["ingest_runs"]
    return windows.fetch_windows(runs, settings).drop("started_at")


def fetch_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every requested page with its attempt count and retry wait time."""
    pull = Pull.recorded(Inputs(spark, data_dir), settings)
    return get_requested_pages(pull.windows, pull.responses).select(
        *WINDOW_KEY,
        "page_no",
        "tries",
        "response_id",
        "status_code",
        "ok",
        "wait_seconds"
    )


def fetch_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each window's outcome: ``load``, ``skip``, ``fail`` or ``unreached``."""
    pull = Pull.recorded(Inputs(spark, data_dir), settings)
    return pull.outcomes.select(*WINDOW_KEY, "outcome", "status_code", "points")


def fetch_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each skipped or failed window with its subject, failing page and API error message."""
    return Pull.recorded(Inputs(spark, data_dir), settings).failures()


def unnest_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data points of all loaded windows, each with its full JSON payload."""
    pull = Pull.recorded(Inputs(spark, data_dir), settings)
    points = parse_common_fields(pull.points(pull.loaded), "point_name", "civil_date")
    name = col("point_name").alias("name")
    return points.select(
        *WINDOW_KEY, "page_no", "point_no", "subject_id", name, "civil_date", "raw"
    )


def ingest_run_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each run's status, point of failure, request count and retry wait time."""
    return (
        Pull.recorded(Inputs(spark, data_dir), settings).run_status().drop("started_at")
    )


def replace_days_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run the ingest and count the raw rows each loaded window would delete and insert."""
    inputs = Inputs(spark, data_dir)
    pull = Pull.recorded(inputs, settings)
    loaded = materialize(pull.loaded)
    fetched = parse_common_fields(pull.points(loaded), "civil_date")
    row_dfs = [
        union_raw_tables(inputs, settings, "civil_date").select(*STORED_DAY_KEY),
        fetched.withColumnRenamed("started_at", "loaded_at").select(
            *STORED_DAY_KEY, *LOAD_ORDER_COLUMNS
        ),
    ]
    return count_replaced_rows(loaded, union_all(row_dfs)).drop(
        "started_at", "window_no"
    )


def ingest_pull(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply all runs to a copy of the raw tables and count the stored rows per civil day."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    ingest(warehouse, Pull.recorded(inputs, settings), seed=inputs)
    last_run = F.max(when(col("run_id").isNotNull(), struct(*LOAD_ORDER_COLUMNS)))
    return (
        union_raw_tables(warehouse.reopen(), settings)
        .groupBy(*STORED_DAY_KEY)
        .agg(count("*").alias("stored_rows"), last_run["run_id"].alias("last_run_id"))
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan the ingest runs needed to backfill every past day that fails the freshness check."""
    inputs = Inputs(spark, data_dir)
    subjects = inputs["subjects"]
    gap_windows = get_gap_windows(
        find_failing_days(subjects, inputs, settings), subjects, settings
    )
    return plan_backfill_runs(gap_windows, settings.run_start)


def ingest_backfill_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill runs with an explicit start date into an empty warehouse, restarting partway through.

    Returns row counts and date coverage per subject and data type.
    """
    inputs = Inputs(spark, data_dir)
    runs = inputs["ingest_runs"].filter(col("start_date").isNotNull())
    pull = Pull.replayed(runs, inputs["api_responses"], settings)
    warehouse = inputs.warehouse()
    # The first call stops after one seven-day step. The second resumes from committed state only.
    backfill(warehouse, pull, days_per_step=7, max_steps=1)
    backfill(warehouse.reopen(), pull, days_per_step=366)
    return (
        union_raw_tables(warehouse.reopen(), settings)
        .groupBy("subject_id", "data_type")
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("civil_date").isNull()).alias("undated_rows"),
            count_distinct("civil_date").alias("stored_days"),
            F.min("civil_date").alias("first_day"),
            F.max("civil_date").alias("last_day"),
        )
    )


def live_api_pull(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Execute all runs with the live client against recorded responses and return the outcomes."""
    inputs = Inputs(spark, data_dir)
    fetch = LiveFetch(inputs.warehouse(), inputs["ingest_runs"], settings)
    return fetch.finish(
        create_replay_transport(inputs["api_responses"]), NO_RATE_LIMIT
    ).outcomes.select(
        *WINDOW_KEY,
        "subject_id",
        "outcome",
        "status_code",
        "points",
        "requests",
        "wait_seconds"
    )


def live_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Ingest with the live client, stopping and resuming mid-fetch, and report on every window."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(root)
    seed_raw_tables(warehouse, inputs, settings)
    job_args = (
        inputs["ingest_runs"],
        create_replay_transport(inputs["api_responses"]),
        settings,
    )
    # The first call stops after four windows per run. The second resumes from committed state only.
    initial_pull = ingest_live(
        warehouse, *job_args, replace(NO_RATE_LIMIT, windows_per_step=4), max_steps=1
    )
    resumed_pull = ingest_live(warehouse.reopen(), *job_args, NO_RATE_LIMIT)

    attempts = enumerate([initial_pull, resumed_pull], 1)
    responses = union_all(
        pull.responses.withColumn("start", lit(attempt)) for attempt, pull in attempts
    )
    has_recording = ~col("error").eqNullSafe(Unrecorded.__name__)
    is_final = ~col("state").isin("paging", "waiting")
    request_stats = responses.groupBy(*WINDOW_KEY).agg(
        count_if(has_recording & (col("start") == 2)).alias("requests"),
        F.min(when(is_final, col("start"))).alias("finished_in"),
    )
    rows_by_day = union_raw_tables(warehouse.reopen(), settings).groupBy(
        *STORED_DAY_KEY
    )
    counts = rows_by_day.agg(count("*").alias("day_rows")).withColumnRenamed(
        "civil_date", "civil_day"
    )
    outcomes = resumed_pull.outcomes.select(*WINDOW_KEY, "subject_id", "outcome")
    window_stats = join_to_grid(outcomes, request_stats, WINDOW_KEY, ["requests"])
    return join_to_grid(window_stats, counts, counts.columns[:-1], ["day_rows"]).select(
        *outcomes.columns, "requests", "day_rows", "finished_in"
    )
