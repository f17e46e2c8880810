"""Named queries that train models. Each takes a Spark session and the input table directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pacemill.learning.clusters import cluster_subjects
from pacemill.learning.forecast import HORIZON_DAYS, forecast_steps
from pacemill.learning.sessions import predict_calories, predict_exercise_types
from pacemill.marts.catalog import Models
from pacemill.session import scratch_folder
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.inputs import Inputs


def _holdout_start_date(settings: Settings) -> date:
    """Return the first day of last month, so that at least a full month of sessions is held out."""
    return (settings.run_date.replace(day=1) - timedelta(1)).replace(day=1)


def exercise_type_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict types for unlabelled and recent sessions, to impute missing labels and detect wrong ones."""
    sessions = Models.over(spark, data_dir, settings)["dated_sessions"]
    return predict_exercise_types(
        sessions, _holdout_start_date(settings), scratch_folder(spark, "types")
    ).rows


def calorie_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict calories for recent sessions and for missing values, which otherwise count as zero."""
    sessions = Models.over(spark, data_dir, settings)["dated_sessions"]
    return predict_calories(
        sessions, _holdout_start_date(settings), scratch_folder(spark, "kcal")
    ).rows


def steps_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the steps forecast over the last seven days, returning predicted and actual steps."""
    steps_daily = Models.over(spark, data_dir, settings)["steps_daily"]
    return forecast_steps(steps_daily, settings.days_ago(HORIZON_DAYS)).rows


def activity_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Return each subject's exercise category mix and cluster assignment."""
    inputs = Inputs(spark, data_dir)
    categorized = Models(inputs, settings)["exercise_daily_categorized"]
    return cluster_subjects(categorized, inputs.warehouse(root))
