"""Backfill of days left without data by an outage."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from pacemill.ingest.gaps import CIVIL_WINDOW_KEY, plan_backfill_runs, get_gap_windows
from pacemill.ingest.pull import Pull
from pacemill.ingest.replace import apply_pull
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import BroadcastKeySet
from pacemill.plans.refresh import sync_marts
from pacemill.quality.freshness import find_failing_days, get_day_statuses
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.payloads import DATA_TYPES
from pacemill.sources.warehouse import Warehouse

GAPS = "repair_gaps"
PLAN = "repair_runs"
FAILURES = "repair_failures"


def repair_gaps(
    warehouse: Warehouse,
    subjects_df: DataFrame,
    fetch: Callable[[DataFrame], Pull],
    settings: Settings,
    started_at: datetime,
) -> DataFrame:
    """Refetch the days that fail the freshness check and refresh all ten marts.

    The gaps and the backfill plan are committed first. Calls with the same ``started_at`` replay
    that plan idempotently: an interrupted repair resumes, and a completed one is unchanged.

    Args:
        fetch: Returns the API responses for the planned runs.

    Returns:
        Each gap day with its old and new status, window counts, steps and load.
    """
    is_resumed = warehouse.notes.get("repair_started_at") == started_at.isoformat()
    if not is_resumed:
        warehouse.write(GAPS, find_failing_days(subjects_df, warehouse, settings))
        windows_df = get_gap_windows(warehouse[GAPS], subjects_df, settings)
        warehouse.write(PLAN, plan_backfill_runs(windows_df, started_at))
        warehouse.notes["repair_started_at"] = started_at.isoformat()
        warehouse.commit()

    pull = fetch(warehouse[PLAN])
    record_failures = partial(warehouse.write, FAILURES, pull.failures())
    run_in_parallel(
        warehouse.spark, [record_failures, partial(apply_pull, warehouse, pull)]
    )
    recomputed_days_df = sync_marts(warehouse, settings, subjects_df)
    warehouse.commit()
    # When resuming, any day may have changed since the earlier call detected the gaps.
    return _get_repair_outcomes(
        warehouse, subjects_df, settings, None if is_resumed else recomputed_days_df
    )


def _recheck_gap_days(
    warehouse: Warehouse, settings: Settings, changed_days_df: DataFrame | None
) -> DataFrame:
    """Return the current ``status`` of each gap day.

    Args:
        changed_days_df: The subject-days whose raw rows may have changed since the gaps were
            detected, if known. Only their rows are parsed; other gap days keep their status.
    """
    gaps_df = warehouse[GAPS]
    if changed_days_df is None:
        return get_day_statuses(gaps_df.select(*DAY_KEY), warehouse, settings)
    day_keys = BroadcastKeySet(changed_days_df, "activity_date")
    raw = {
        data_type.table: day_keys.around(warehouse[data_type.table])
        for data_type in DATA_TYPES
    }
    new_statuses_df = get_day_statuses(day_keys.rows, raw, settings).withColumnRenamed(
        "status", "new_status"
    )
    status = coalesce("new_status", "status").alias("status")
    return gaps_df.join(new_statuses_df, list(DAY_KEY), "left").select(*DAY_KEY, status)


def _get_repair_outcomes(
    warehouse: Warehouse,
    subjects_df: DataFrame,
    settings: Settings,
    changed_days_df: DataFrame | None,
) -> DataFrame:
    gaps_df = warehouse[GAPS]
    window_counts_df = (
        get_gap_windows(gaps_df, subjects_df, settings)
        .join(warehouse[FAILURES], list(CIVIL_WINDOW_KEY), "left")
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("planned_windows"),
            count_if(col("outcome").isNull()).alias("loaded_windows"),
        )
    )
    current_statuses_df = _recheck_gap_days(warehouse, settings, changed_days_df)
    report_df = gaps_df.withColumnRenamed("status", "old_status")
    for daily_df in (
        current_statuses_df,
        window_counts_df,
        warehouse["steps_daily"],
        warehouse["load_daily"],
    ):
        report_df = report_df.join(daily_df, list(DAY_KEY), "left")
    return report_df.withColumnRenamed("status", "new_status")
