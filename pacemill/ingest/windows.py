"""Expand run arguments into fetch windows: one paginated request per data type and civil day."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    lit,
    posexplode,
    when,
    xxhash64,
)

from pacemill.functions.dates import local_date
from pacemill.operators.series import date_spine
from pacemill.settings import Settings
from pacemill.sources.payloads import DATA_TYPES

ALL_TYPES = "all"
TYPE_NAMES = [kind.name for kind in DATA_TYPES]
WINDOW_KEY = ("run_id", "data_type", "civil_day")


def plan_runs(
    subjects: DataFrame,
    started_at: datetime,
    data_type: str = ALL_TYPES,
    start: date | None = None,
    end: date | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Build one ``ingest_runs`` row per subject, with run IDs derived deterministically from the arguments.

    Args:
        start: Start date, inclusive. Defaults to ``lookback_days`` before ``end``.
        end: End date, exclusive. Defaults to the date of ``started_at``.

    Raises:
        ValueError: If the data type is unknown or the lookback is less than one day.
    """
    if data_type not in (ALL_TYPES, *TYPE_NAMES):
        raise ValueError(
            f"data type must be {ALL_TYPES!r} or one of {TYPE_NAMES}: {data_type!r}"
        )
    if lookback_days is not None and lookback_days < 1:
        raise ValueError(f"lookback must be at least 1 day: {lookback_days}")
    arg_columns = {
        "started_at": lit(started_at),
        "data_type": lit(data_type),
        "start_date": lit(start).cast("date"),
        "end_date": lit(end).cast("date"),
        "lookback_days": lit(lookback_days).cast("int"),
    }
    args_hash = xxhash64(
        lit(repr((started_at.timestamp(), data_type, start, end, lookback_days)))
    )
    run_id = col("subject_id").bitwiseXOR(args_hash)
    return subjects.select(run_id.alias("run_id"), "subject_id").withColumns(
        arg_columns
    )


def _requested_type() -> Column:
    return coalesce("data_type", lit(ALL_TYPES))


def _lookback_days(settings: Settings) -> Column:
    return coalesce("lookback_days", lit(settings.lookback_days))


def is_valid_run(settings: Settings) -> Column:
    """Return a condition that is true when a stored run's data type and lookback are valid."""
    return _requested_type().isin(ALL_TYPES, *TYPE_NAMES) & (
        _lookback_days(settings) >= 1
    )


def fetch_windows(runs: DataFrame, settings: Settings) -> DataFrame:
    """Return the fetch windows of all valid runs, numbered in processing order within each run.

    A window is ``skippable`` if the run only refetches it as part of the lookback. Yesterday is
    never skippable, and neither is any day of a run with an explicit start date.
    """
    end = coalesce("end_date", local_date("started_at", settings.time_zone))
    start = coalesce("start_date", date_sub(end, _lookback_days(settings)))
    is_all_types = _requested_type() == ALL_TYPES
    data_types = when(is_all_types, lit(TYPE_NAMES)).otherwise(array("data_type"))
    date_ranges = runs.filter(is_valid_run(settings)).select(
        "run_id",
        "subject_id",
        "started_at",
        start.alias("start"),
        end.alias("end"),
        col("start_date").isNull().alias("is_lookback"),
        posexplode(data_types).alias("type_no", "data_type"),
    )
    window_offset = col("type_no") * datediff("end", "start") + datediff(
        "civil_day", "start"
    )
    return date_spine(
        date_ranges, col("start"), date_sub("end", 1), "civil_day"
    ).select(
        *WINDOW_KEY,
        "subject_id",
        (window_offset + 1).alias("window_no"),
        (col("is_lookback") & (datediff("end", "civil_day") >= 2)).alias("skippable"),
        "started_at",
    )
