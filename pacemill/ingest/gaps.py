"""Plan ingest runs that backfill missing days."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    xxhash64,
)

from pacemill.functions.dates import SECONDS_PER_DAY, local_date
from pacemill.ingest.windows import TYPE_NAMES
from pacemill.marts.daily import DAY_KEY
from pacemill.marts.steps import with_home_zone
from pacemill.operators.series import date_spine, cross_join_values
from pacemill.settings import Settings

CIVIL_WINDOW_KEY = ("subject_id", "data_type", "civil_day")


def get_gap_windows(
    gaps: DataFrame, subjects: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per ``data_type`` and overlapping ``civil_day`` for each missing subject-day.

    The marts use a single reporting time zone, but the API is queried by the subject's local
    date. For subjects in other time zones, one reporting day overlaps two local days.
    """

    def to_civil_day(offset_days: int, offset_micros: int) -> Column:
        epoch_seconds = (unix_date("activity_date") + offset_days).cast(
            "bigint"
        ) * SECONDS_PER_DAY
        midnight = to_utc_timestamp(
            timestamp_seconds(epoch_seconds), settings.time_zone
        )
        return local_date(
            timestamp_micros(unix_micros(midnight) + offset_micros), col("time_zone")
        )

    gaps_with_zone = with_home_zone(gaps.select(*DAY_KEY), subjects, settings)
    civil_days = date_spine(
        gaps_with_zone, to_civil_day(0, 0), to_civil_day(1, -1), "civil_day"
    )
    return cross_join_values(civil_days, "data_type", TYPE_NAMES).select(
        *CIVIL_WINDOW_KEY, "activity_date"
    )


def plan_backfill_runs(windows: DataFrame, started_at: datetime) -> DataFrame:
    """Build ``ingest_runs`` rows with deterministic run ids from :func:`get_gap_windows` output.

    Each window gets its own run to isolate failures. Start times are offset by microseconds so
    that the runs are applied oldest day first.
    """
    start_micros = unix_micros(lit(started_at)) + unix_date("civil_day")
    return (
        windows.select(*CIVIL_WINDOW_KEY)
        .distinct()
        .select(
            col("subject_id")
            .bitwiseXOR(xxhash64("data_type", start_micros))
            .alias("run_id"),
            "subject_id",
            timestamp_micros(start_micros).alias("started_at"),
            "data_type",
            col("civil_day").alias("start_date"),
            date_add("civil_day", 1).alias("end_date"),
            lit(None).cast("int").alias("lookback_days"),
        )
    )
