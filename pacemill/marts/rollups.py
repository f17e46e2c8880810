"""Weekly and monthly rollups of exercise minutes. Periods without exercise are omitted."""

from pyspark.sql import Column, DataFrame

from pacemill.functions.dates import monday_of, month_of
from pacemill.functions.measures import total


def _sum_minutes_by_period(exercise_daily: DataFrame, period: Column) -> DataFrame:
    return exercise_daily.groupBy("subject_id", period, "activity_name").agg(
        total("duration_minutes").alias("duration_minutes")
    )


def exercise_weekly(exercise_daily: DataFrame) -> DataFrame:
    """Sum minutes per subject, week (starting Monday) and activity name."""
    return _sum_minutes_by_period(
        exercise_daily, monday_of("activity_date").alias("week_start")
    )


def exercise_monthly(exercise_daily: DataFrame) -> DataFrame:
    """Sum minutes per subject, calendar month and activity name."""
    return _sum_minutes_by_period(
        exercise_daily, month_of("activity_date").alias("month_start")
    )
