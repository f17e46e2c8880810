"""Named dashboard queries. Each takes a SparkSession and the input table directory."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pacemill.functions.dates import in_last_days
from pacemill.marts.catalog import MARTS, VIEWS, Models
from pacemill.marts.user_sql import run_sql
from pacemill.reports import compare, trends, weekly
from pacemill.settings import DEFAULT_SETTINGS, Settings

# Summarizes each subject's training activity on the days they meet the step goal.
GOAL_DAYS_SQL = """
SELECT subject_id,
       count(*) AS recorded_days,
       count_if(steps >= :goal) AS goal_days,
       coalesce(try_sum(load) FILTER (WHERE steps >= :goal), 0) AS goal_day_load,
       count_if(steps >= :goal AND exercised IS NULL) AS goal_days_without_exercise
FROM steps_daily
LEFT JOIN load_daily USING (subject_id, activity_date)
LEFT JOIN (SELECT DISTINCT subject_id, activity_date, true AS exercised FROM exercise_daily)
  USING (subject_id, activity_date)
WHERE activity_date BETWEEN :start AND :end
GROUP BY subject_id
"""


def week_kpi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return exercise minutes by category for each subject and report week."""
    models = Models.over(spark, data_dir, settings)
    return weekly.week_kpi(
        models["subjects"], models["exercise_daily_categorized"], settings
    )


def week_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return load with the mean and closing ACWR for each subject and report week."""
    models = Models.over(spark, data_dir, settings)
    return weekly.week_load(models["subjects"], models["acwr_daily"], settings)


def week_category_grid(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    week: date | None = None,
) -> DataFrame:
    """Return the day-by-category grid of minutes for one week (default: the latest)."""
    models = Models.over(spark, data_dir, settings)
    return weekly.week_category_grid(
        models["subjects"],
        models["exercise_daily_categorized"],
        week or settings.latest_week,
    )


def week_load_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    week: date | None = None,
) -> DataFrame:
    """Return daily load, rolling means and ACWR for one week (default: the latest)."""
    models = Models.over(spark, data_dir, settings)
    return weekly.week_load_days(
        models["subjects"], models["acwr_daily"], week or settings.latest_week
    )


def week_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    week: date | None = None,
) -> DataFrame:
    """Summarize one week (default: the latest) as seven daily rows and a total row."""
    models = Models.over(spark, data_dir, settings)
    return weekly.week_summary(
        models["subjects"],
        models["exercise_daily_categorized"],
        models["acwr_daily"],
        week or settings.latest_week,
    )


def compare_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both weeks' summary metrics and their deltas for each comparison request."""
    models = Models.over(spark, data_dir, settings)
    return compare.compare_weeks(
        models["week_picks"],
        models["exercise_daily_categorized"],
        models["acwr_daily"],
        settings,
    )


def compare_exercise_by_weekday(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both weeks' minutes by weekday and category for each comparison request."""
    models = Models.over(spark, data_dir, settings)
    return compare.exercise_by_weekday(
        models["week_picks"], models["exercise_daily_categorized"], settings
    )


def compare_load_by_weekday(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both weeks' load and ACWR by weekday for each comparison request."""
    models = Models.over(spark, data_dir, settings)
    return compare.load_by_weekday(models["week_picks"], models["acwr_daily"], settings)


def week_ceilings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ACWR chart's y-axis limit for each week of a request and for both combined."""
    models = Models.over(spark, data_dir, settings)
    return compare.compute_chart_axis_limits(
        models["week_picks"], models["acwr_daily"], settings
    )


def acwr_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last 90 days of load, rolling means, ACWR and ACWR zone."""
    return trends.acwr_trend(
        Models.over(spark, data_dir, settings)["acwr_daily"], settings
    )


def acwr_ceiling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each subject's 90-day peak ACWR and the resulting y-axis limit."""
    models = Models.over(spark, data_dir, settings)
    date_filter = in_last_days(trends.DAILY_TREND_DAYS, settings)
    return trends.compute_acwr_axis_limit(
        models["subjects"], models["acwr_daily"], date_filter
    )


def exercise_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily, weekly and monthly minutes by activity name for the exercise page."""
    models = Models.over(spark, data_dir, settings).pin("exercise_daily")
    return trends.exercise_trend(
        models["exercise_daily"],
        models["exercise_weekly"],
        models["exercise_monthly"],
        settings,
    )


def steps_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last 90 days of daily steps, flagging days that meet the step goal."""
    trend_settings = settings.covering(
        settings.days_ago(trends.DAILY_TREND_DAYS), settings.yesterday
    )
    return trends.steps_trend(
        Models.over(spark, data_dir, trend_settings)["steps_daily"], settings
    )


def steps_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mean daily steps and total steps per week, with weeks starting on Monday."""
    return trends.steps_weekly(Models.over(spark, data_dir, settings)["steps_daily"])


def strength_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both strength streaks with 30-day totals of sessions, minutes and calories."""
    models = Models.over(spark, data_dir, settings)
    return trends.strength_overview(
        models["strength_streak"], models["strength_daily"], settings
    )


def strength_weekly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return weekly strength metrics for the last 180 days, including inactive weeks."""
    models = Models.over(spark, data_dir, settings)
    return trends.strength_weekly_trend(models["strength_weekly"], settings)


def strength_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last 90 days of daily strength minutes and session counts."""
    return trends.strength_trend(
        Models.over(spark, data_dir, settings)["strength_daily"], settings
    )


def sql_over_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    text: str = GOAL_DAYS_SQL,
    parameters: Mapping | None = None,
) -> DataFrame:
    """Run a Spark SQL query that can reference the marts and staging views by name.

    Unless overridden by ``parameters``, ``:start`` and ``:end`` are the bounds of the last complete
    month and ``:goal`` is the step goal.
    """
    month_end = settings.run_date.replace(day=1) - timedelta(1)
    defaults = {
        "start": month_end.replace(day=1),
        "end": month_end,
        "goal": settings.step_goal,
    }
    models = Models.over(spark, data_dir, settings)
    return run_sql(
        spark, text, {**defaults, **(parameters or {})}, models, [*MARTS, *VIEWS]
    )
