"""Weekly report tables. Each subject gets a full set of rows, zero-filled for no activity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, dayofweek, lit, when

from pacemill.functions.dates import (
    date_range,
    in_week,
    sunday_of,
    week_label,
    weekday_label,
)
from pacemill.functions.measures import (
    last_non_null,
    round_half_up,
    total,
    total_or_zero,
)
from pacemill.marts.daily import DAY_KEY
from pacemill.marts.strength import WEEK_KEY
from pacemill.operators.series import (
    join_to_grid_preserving_nulls,
    join_to_grid,
    cross_join_values,
)
from pacemill.settings import Settings
from pacemill.staging.points import CATEGORIES

REPORT_WEEKS = 26
MINUTE_COLUMNS = (*[f"{category}_min" for category in CATEGORIES], "total_min")


def category_minutes() -> list[Column]:
    """Return aggregate expressions that pivot minutes into a column per category and a total."""
    minutes = col("duration_minutes")
    exprs = [when(col("category") == category, minutes) for category in CATEGORIES] + [
        minutes
    ]
    return [
        total_or_zero(expr).alias(name) for expr, name in zip(exprs, MINUTE_COLUMNS)
    ]


def get_report_weeks(subjects: DataFrame, settings: Settings) -> DataFrame:
    """Return each subject's Sunday-start dashboard weeks. Week 1 contains yesterday."""
    week_start = date_sub(lit(settings.latest_week), (col("week_no") - 1) * 7)
    return cross_join_values(subjects, "week_no", range(1, REPORT_WEEKS + 1)).select(
        "subject_id",
        week_start.alias("week_start"),
        "week_no",
        week_label(week_start).alias("week_label"),
    )


def _group_by_report_week(daily: DataFrame, settings: Settings) -> GroupedData:
    earliest_week = settings.latest_week - timedelta(weeks=REPORT_WEEKS - 1)
    return daily.filter(col("activity_date") >= earliest_week).groupBy(
        "subject_id", sunday_of("activity_date").alias("week_start")
    )


def _get_week_days(subjects: DataFrame, week_start: date) -> DataFrame:
    days = date_range(week_start, week_start + timedelta(6))
    return cross_join_values(subjects.select("subject_id"), "activity_date", days)


def week_kpi(
    subjects: DataFrame, categorized: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate exercise minutes by category for each subject and report week."""
    minutes = _group_by_report_week(categorized, settings).agg(*category_minutes())
    return join_to_grid(
        get_report_weeks(subjects, settings), minutes, WEEK_KEY, MINUTE_COLUMNS
    )


def week_load(subjects: DataFrame, acwr: DataFrame, settings: Settings) -> DataFrame:
    """Compute total load and the average and latest workload ratio for each report week."""
    metrics = _group_by_report_week(acwr, settings).agg(
        total_or_zero("load").alias("total_load"),
        round_half_up(avg("acwr"), 2).alias("avg_acwr"),
        round_half_up(last_non_null(col("acwr")), 2).alias("latest_acwr"),
    )
    weeks = get_report_weeks(subjects, settings).select(*WEEK_KEY)
    return join_to_grid_preserving_nulls(weeks, metrics, WEEK_KEY, ["total_load"])


def week_category_grid(
    subjects: DataFrame, categorized: DataFrame, week_start: date
) -> DataFrame:
    """Return the week's minutes per day and category for the stacked chart."""
    grid = cross_join_values(
        _get_week_days(subjects, week_start), "category", CATEGORIES
    )
    week_df = categorized.filter(in_week(week_start))
    return join_to_grid(grid, week_df, [*DAY_KEY, "category"], ["duration_minutes"])


def week_load_days(subjects: DataFrame, acwr: DataFrame, week_start: date) -> DataFrame:
    """Return the week's daily load, ACWR and rolling averages. Only load is zero-filled."""
    week_df = acwr.filter(in_week(week_start)).select(
        *DAY_KEY,
        "load",
        round_half_up(col("acwr"), 2).alias("acwr"),
        round_half_up(col("acute_7d"), 1).alias("acute_7d"),
        round_half_up(col("chronic_28d"), 1).alias("chronic_28d"),
    )
    return join_to_grid(
        _get_week_days(subjects, week_start), week_df, DAY_KEY, ["load"]
    )


def week_summary(
    subjects: DataFrame, categorized: DataFrame, acwr: DataFrame, week_start: date
) -> DataFrame:
    """Return daily minutes, load and ACWR, plus a ``Total`` row per subject with a null ACWR."""
    minutes = (
        categorized.filter(in_week(week_start))
        .groupBy(*DAY_KEY)
        .agg(*category_minutes())
    )
    daily = join_to_grid(
        week_load_days(subjects, acwr, week_start), minutes, DAY_KEY, MINUTE_COLUMNS
    )
    sum_columns = (*MINUTE_COLUMNS, "load")
    is_day = col("activity_date").isNotNull()
    label = when(is_day, weekday_label(dayofweek("activity_date") - 1)).otherwise(
        "Total"
    )
    return (
        daily.groupingSets([DAY_KEY, ["subject_id"]], *DAY_KEY)
        .agg(
            *[total(name).alias(name) for name in sum_columns],
            F.max("acwr").alias("acwr"),
        )
        .select(
            "subject_id",
            label.alias("day_label"),
            "activity_date",
            *sum_columns,
            when(is_day, col("acwr")).alias("acwr"),
        )
    )
