"""Additional views of daily steps: goal streaks, home time zones and civil date parity."""

from datetime import timedelta
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, timestamp_seconds, unix_seconds

from pacemill.functions.dates import in_history_range, local_date
from pacemill.functions.measures import total
from pacemill.marts.daily import DAY_KEY, steps_daily
from pacemill.operators.diff import symmetric_difference
from pacemill.operators.series import (
    current_run_length,
    join_to_grid,
    find_runs,
    longest_run_length,
    count_periods_in_state,
)
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.payloads import STEPS
from pacemill.staging.points import stage_points

# Every UTC offset is a multiple of 15 minutes, so a 15-minute bucket never spans local midnight.
QUARTER_HOUR_SECONDS = 900

# Maps tz database names that Java omits to equivalent supported zones.
ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def goal_streaks(
    subjects: DataFrame, daily_steps: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each subject's step goal days and streaks. A day without data breaks a streak."""
    goal_met = col("state")
    streaks = (
        find_runs(daily_steps, col("steps") >= settings.step_goal)
        .groupBy("subject_id")
        .agg(
            F.sum("length").alias("recorded_days"),
            count_periods_in_state(goal_met).alias("goal_days"),
            current_run_length(goal_met).alias("current_streak_days"),
            longest_run_length(goal_met).alias("best_streak_days"),
        )
    )
    return join_to_grid(
        subjects.select("subject_id"), streaks, ["subject_id"], streaks.columns[1:]
    )


def _get_supported_zones(spark: SparkSession) -> list[str]:
    """Return the tz database names that Spark supports, directly or through an alias."""
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return sorted(available_timezones() & {*java_zone_ids, *ZONE_ALIASES})


def with_home_zone(df: DataFrame, subjects: DataFrame, settings: Settings) -> DataFrame:
    """Add each subject's home time zone, falling back to the default if it is unknown.

    ``zone_used`` holds the selected zone, and ``time_zone`` holds its Spark-compatible name.
    """
    quoted_zones = ", ".join(
        f"'{name}'" for name in _get_supported_zones(subjects.sparkSession)
    )
    home_zones = subjects.filter(f"time_zone IN ({quoted_zones})").select(
        "subject_id", "time_zone"
    )
    return (
        df.join(home_zones, "subject_id", "left")
        .fillna({"time_zone": settings.time_zone})
        .withColumn("zone_used", col("time_zone"))
        .replace(ZONE_ALIASES, subset="time_zone")
    )


def home_zone_days(
    subjects: DataFrame, raw_steps: DataFrame, settings: Settings
) -> DataFrame:
    """Sum daily steps in each subject's home time zone, or the default zone if theirs is unknown.

    Steps are pre-aggregated into 15-minute buckets to limit per-subject skew in the join.
    """
    date_margin = timedelta(2)
    bucket_start = (
        floor(unix_seconds("start_time") / QUARTER_HOUR_SECONDS) * QUARTER_HOUR_SECONDS
    )
    bucketed_steps = (
        stage_points(raw_steps, STEPS, settings, "start_time", "activity_date", "steps")
        .filter(col("activity_date") >= settings.history_start - date_margin)
        .filter(col("activity_date") <= settings.yesterday + date_margin)
        .groupBy("subject_id", timestamp_seconds(bucket_start).alias("quarter"))
        .agg(total("steps").alias("steps"))
    )
    return (
        with_home_zone(bucketed_steps, subjects, settings)
        .withColumn("activity_date", local_date("quarter", col("time_zone")))
        .filter(in_history_range(settings))
        .groupBy(*DAY_KEY, "zone_used")
        .agg(total("steps").alias("steps"))
    )


def civil_date_parity(raw_steps: DataFrame, settings: Settings) -> DataFrame:
    """Return rows where daily steps by local date (``current``) and civil date (``legacy``) differ."""
    by_both_dates = materialize(
        stage_points(raw_steps, STEPS, settings, "activity_date", "civil_date", "steps")
        .groupBy(*DAY_KEY, "civil_date")
        .agg(total("steps").alias("steps"))
    )
    by_civil_date = by_both_dates.withColumn("activity_date", col("civil_date"))
    return symmetric_difference(
        steps_daily(by_both_dates.filter(in_history_range(settings))),
        steps_daily(by_civil_date.filter(in_history_range(settings))),
        ("current", "legacy"),
    )
