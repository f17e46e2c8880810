"""The five daily marts. Days without data are omitted, and summing only nulls returns null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pacemill.functions.measures import total

DAY_KEY = ("subject_id", "activity_date")
FRACTIONAL_COLUMNS = ("distance_km", "calories_kcal")


def _sum_columns(*names: str) -> list[Column]:
    return [
        (F.sum if name in FRACTIONAL_COLUMNS else total)(name).alias(name)
        for name in names
    ]


def steps_daily(steps: DataFrame) -> DataFrame:
    """Sum steps per subject and day."""
    return steps.groupBy(*DAY_KEY).agg(*_sum_columns("steps"))


def load_daily(zone_minutes: DataFrame) -> DataFrame:
    """Compute training load per subject and day as the unweighted sum of all active-zone minutes."""
    return zone_minutes.groupBy(*DAY_KEY).agg(total("value").alias("load"))


def exercise_daily(sessions: DataFrame) -> DataFrame:
    """Sum minutes, distance and calories per subject, day and activity name."""
    return sessions.groupBy(*DAY_KEY, "activity_name").agg(
        *_sum_columns("duration_minutes", "distance_km", "calories_kcal")
    )


def exercise_daily_categorized(sessions: DataFrame) -> DataFrame:
    """Sum minutes per subject, day and category."""
    return sessions.groupBy(*DAY_KEY, "category").agg(*_sum_columns("duration_minutes"))


def strength_daily(sessions: DataFrame) -> DataFrame:
    """Aggregate strength sessions, minutes, calories and zone minutes per subject and day."""
    return (
        sessions.filter(col("category") == "strength")
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("session_count"),
            *_sum_columns("duration_minutes", "calories_kcal", "active_zone_minutes"),
        )
    )
