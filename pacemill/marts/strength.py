"""Weekly strength training metrics, with weeks starting on Sunday.

Strength training barely raises the heart rate, so it is tracked separately from heart-rate load.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from pacemill.functions.dates import sunday_of
from pacemill.functions.measures import last_non_null, total, total_or_zero
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import union_all
from pacemill.operators.series import (
    current_run_length,
    join_to_grid_preserving_nulls,
    fill_gaps,
    join_to_grid,
    find_runs,
    longest_run_length,
    subject_date_window,
)
from pacemill.settings import Settings

WEEK_KEY = ("subject_id", "week_start")
STREAK_COLUMNS = ("current_streak_weeks", "best_streak_weeks")


def _group_by_week(daily: DataFrame) -> GroupedData:
    """Group by subject and week, partitioning so that later windows and joins reuse the shuffle.

    Expects only a few rows per subject and day.
    """
    week_start = sunday_of("activity_date").alias("week_start")
    return daily.repartition("subject_id").groupBy("subject_id", week_start)


def strength_weekly(
    strength_daily: DataFrame, exercise_daily: DataFrame, settings: Settings
) -> DataFrame:
    """Return weekly totals from a subject's first strength session to their last exercise of any kind.

    Inactive weeks are zero-filled so that they can break a streak.
    """
    weeks = _group_by_week(
        union_all([strength_daily, exercise_daily.select(*DAY_KEY).distinct()])
    ).agg(
        total("session_count").alias("sessions"),
        count("session_count").alias("active_days"),
        total("duration_minutes").alias("duration_minutes"),
        F.sum("calories_kcal").alias("calories_kcal"),
    )
    has_begun = count("sessions").over(subject_date_window("week_start")) > 0
    return fill_gaps(
        weeks.withColumn("has_begun", has_begun).filter("has_begun"),
        ["sessions", "active_days", "duration_minutes", "calories_kcal"],
        "week_start",
        step=7,
    ).withColumn("meets_target", col("sessions") >= settings.strength_target)


def _find_target_runs(weekly: DataFrame) -> DataFrame:
    total_sessions = F.sum("sessions").alias("sessions")
    return find_runs(
        weekly, col("meets_target"), total_sessions, date_column="week_start", step=7
    )


def strength_runs(weekly: DataFrame) -> DataFrame:
    """Return each run of consecutive weeks in which a subject met the target."""
    return (
        _find_target_runs(weekly)
        .filter("state")
        .select(
            "subject_id",
            col("first").alias("first_week"),
            col("last").alias("last_week"),
            col("length").alias("run_weeks"),
            "sessions",
            col("is_latest").alias("is_current"),
        )
    )


def strength_streak(subjects: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute each subject's current and longest streak.

    A partial final week is evaluated against the same target as a complete week.
    """
    target_met = col("state")
    streaks = (
        _find_target_runs(weekly)
        .groupBy("subject_id")
        .agg(
            current_run_length(target_met).alias("current_streak_weeks"),
            longest_run_length(target_met).alias("best_streak_weeks"),
        )
    )
    return join_to_grid(
        subjects.select("subject_id"), streaks, ["subject_id"], STREAK_COLUMNS
    )


def load_contrast(
    weekly: DataFrame, strength_daily: DataFrame, acwr: DataFrame
) -> DataFrame:
    """Compare weekly strength training with the heart-rate load used in the workload ratio."""
    weekly_load = _group_by_week(union_all([strength_daily, acwr])).agg(
        total_or_zero("active_zone_minutes").alias("strength_azm"),
        total_or_zero("load").alias("total_load"),
        last_non_null(col("acwr")).alias("latest_acwr"),
    )
    return join_to_grid_preserving_nulls(
        weekly, weekly_load, WEEK_KEY, ["strength_azm", "total_load"]
    ).select(
        *WEEK_KEY,
        "sessions",
        col("duration_minutes").alias("strength_minutes"),
        "strength_azm",
        "total_load",
        try_divide("strength_azm", "duration_minutes").alias("azm_per_minute"),
        try_divide("strength_azm", "total_load").alias("strength_share"),
        "latest_acwr",
    )
