"""Trend page datasets. Date filters apply only after the marts are computed over full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit

from pacemill.functions.dates import in_last_days, monday_of
from pacemill.functions.measures import acwr_zone, total
from pacemill.marts.daily import DAY_KEY
from pacemill.marts.strength import WEEK_KEY
from pacemill.operators.joins import union_all
from pacemill.operators.ordered import with_range_partitioned_window
from pacemill.operators.series import join_to_grid
from pacemill.settings import Settings

HEADLINE_WINDOW_DAYS = 30
DAILY_TREND_DAYS = 90
WEEKLY_TREND_DAYS = 180

# The ACWR chart always shows the overload zone, and leaves headroom above its peak.
MIN_AXIS_LIMIT = 1.7
AXIS_HEADROOM_FACTOR = 1.1


def acwr_trend(acwr: DataFrame, settings: Settings) -> DataFrame:
    """Return recent load, rolling means, ACWR and ACWR zone."""
    recent_df = acwr.filter(in_last_days(DAILY_TREND_DAYS, settings))
    return recent_df.withColumn("zone", acwr_zone(col("acwr"))).orderBy(*DAY_KEY)


def compute_acwr_axis_limit(
    subjects: DataFrame, acwr: DataFrame, date_filter: Column
) -> DataFrame:
    """Compute each subject's peak ACWR and y-axis limit over the days matching ``date_filter``."""
    peaks = (
        acwr.filter(date_filter)
        .groupBy("subject_id")
        .agg(F.max("acwr").alias("peak_acwr"))
    )
    return with_axis_limit(
        join_to_grid(subjects.select("subject_id"), peaks, ["subject_id"])
    )


def with_axis_limit(peaks: DataFrame) -> DataFrame:
    """Add ``y_max``, the chart's y-axis limit derived from ``peak_acwr``."""
    y_max = greatest(col("peak_acwr") * AXIS_HEADROOM_FACTOR, lit(MIN_AXIS_LIMIT))
    return peaks.withColumn("y_max", y_max)


def exercise_trend(
    daily: DataFrame, weekly: DataFrame, monthly: DataFrame, settings: Settings
) -> DataFrame:
    """Return minutes by activity name for recent days, all weeks and all months.

    ``row_no`` gives the display order within each subject and grain.
    """
    sources_by_grain = {
        "day": (
            daily.filter(in_last_days(DAILY_TREND_DAYS, settings)),
            "activity_date",
        ),
        "week": (weekly, "week_start"),
        "month": (monthly, "month_start"),
    }
    combined_df = union_all(
        df.select(
            "subject_id",
            lit(grain).alias("grain"),
            col(period_column).alias("period_start"),
            "activity_name",
            "duration_minutes",
        )
        for grain, (df, period_column) in sources_by_grain.items()
    )
    # Activity names are free text, so the date range does not bound the row count per subject.
    numbered_df = with_range_partitioned_window(
        combined_df.withColumn("is_unnamed", col("activity_name").isNull()),
        ["subject_id", "grain"],
        ["period_start", "is_unnamed", "activity_name"],
        totals={"row_no": lit(1)},
    )
    return numbered_df.select(*combined_df.columns, col("row_no").cast("int"))


def steps_trend(steps_daily: DataFrame, settings: Settings) -> DataFrame:
    """Return recent daily steps, flagging days that meet the step goal."""
    meets_goal = coalesce(col("steps") >= settings.step_goal, lit(False))
    recent_df = steps_daily.filter(in_last_days(DAILY_TREND_DAYS, settings))
    return recent_df.withColumn("meets_goal", meets_goal).orderBy(*DAY_KEY)


def steps_weekly(steps_daily: DataFrame) -> DataFrame:
    """Aggregate steps by week, starting on Monday. The mean excludes missing and null days."""
    return (
        steps_daily.groupBy(
            "subject_id", monday_of("activity_date").alias("week_start")
        )
        .agg(avg("steps").alias("avg_steps"), total("steps").alias("total_steps"))
        .orderBy(*WEEK_KEY)
    )


def strength_overview(
    streak: DataFrame, daily: DataFrame, settings: Settings
) -> DataFrame:
    """Return both strength streaks with recent totals of sessions, minutes and calories."""
    recent_totals = (
        daily.filter(in_last_days(HEADLINE_WINDOW_DAYS, settings))
        .groupBy("subject_id")
        .agg(
            total("session_count").alias("sessions_30d"),
            total("duration_minutes").alias("minutes_30d"),
            F.sum("calories_kcal").alias("calories_30d"),
        )
    )
    return join_to_grid(
        streak, recent_totals, ["subject_id"], recent_totals.columns[1:]
    )


def strength_weekly_trend(weekly: DataFrame, settings: Settings) -> DataFrame:
    """Return strength metrics for weeks starting in the trend window, including inactive weeks."""
    return weekly.filter(
        in_last_days(WEEKLY_TREND_DAYS, settings, "week_start")
    ).orderBy(*WEEK_KEY)


def strength_trend(daily: DataFrame, settings: Settings) -> DataFrame:
    """Return recent daily strength minutes and session counts."""
    recent_df = daily.filter(in_last_days(DAILY_TREND_DAYS, settings))
    return recent_df.select(*DAY_KEY, "duration_minutes", "session_count").orderBy(
        *DAY_KEY
    )
