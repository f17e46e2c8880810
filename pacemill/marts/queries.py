"""Named queries for the marts. Each takes a Spark session and the input data directory.

A mart query also writes the mart to the warehouse at ``root``, or to scratch space by default, and
returns the stored table. Each write fully overwrites the previous version. Marts with a date column
are partitioned by it, so ``Warehouse.replace_dates`` can later overwrite individual days.
"""

from pyspark.sql import DataFrame, SparkSession

from pacemill.marts import steps, strength, workload
from pacemill.marts.catalog import MARTS, Models
from pacemill.settings import DEFAULT_SETTINGS, Settings
from pacemill.sources.inputs import Inputs


def _materialize_mart(
    name: str, spark: SparkSession, data_dir: str, settings: Settings, root: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(root)
    warehouse.write(name, Models(inputs, settings)[name], MARTS[name].date_column)
    warehouse.commit()
    return warehouse[name]


def steps_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Sum steps per subject and local day."""
    return _materialize_mart("steps_daily", spark, data_dir, settings, root)


def load_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Compute training load (total active-zone minutes) per subject and local day."""
    return _materialize_mart("load_daily", spark, data_dir, settings, root)


def exercise_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Sum exercise minutes, distance and calories per subject, local day and activity name."""
    return _materialize_mart("exercise_daily", spark, data_dir, settings, root)


def exercise_daily_categorized(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Sum exercise minutes per subject, local day and category."""
    return _materialize_mart(
        "exercise_daily_categorized", spark, data_dir, settings, root
    )


def strength_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Aggregate strength sessions, minutes, calories and zone minutes per subject and local day."""
    return _materialize_mart("strength_daily", spark, data_dir, settings, root)


def exercise_weekly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Sum exercise minutes per subject, week (starting Monday) and activity name."""
    return _materialize_mart("exercise_weekly", spark, data_dir, settings, root)


def exercise_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Sum exercise minutes per subject, calendar month and activity name."""
    return _materialize_mart("exercise_monthly", spark, data_dir, settings, root)


def strength_weekly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Compare each subject's weekly strength training with the target.

    Weeks start on Sunday, and inactive weeks are included.
    """
    return _materialize_mart("strength_weekly", spark, data_dir, settings, root)


def acwr_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Compute each subject's daily acute:chronic workload ratio, with rest days as zero load."""
    return _materialize_mart("acwr_daily", spark, data_dir, settings, root)


def strength_streak(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    root: str | None = None,
) -> DataFrame:
    """Compute each subject's current and longest streak of weeks meeting the strength target."""
    return _materialize_mart("strength_streak", spark, data_dir, settings, root)


def daily_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return steps, exercise minutes, load and workload ratio in one row per subject and day."""
    models = Models.over(spark, data_dir, settings)
    models.pin("steps_daily", "load_daily", "exercise_daily")
    return workload.daily_overview(
        models["acwr_daily"], models["steps_daily"], models["exercise_daily"]
    )


def sync_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find date ranges with no data of any kind, which the workload ratio treats as rest days."""
    return workload.sync_gaps(Models.over(spark, data_dir, settings)["observed_days"])


def acwr_zone_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how long subjects stay under-trained, optimal, elevated or overloaded."""
    return workload.zone_episodes(Models.over(spark, data_dir, settings)["acwr_daily"])


def strength_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every run of consecutive weeks in which a subject met the strength target."""
    return strength.strength_runs(
        Models.over(spark, data_dir, settings)["strength_weekly"]
    )


def strength_load_contrast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare weekly strength training with the heart-rate load used in the workload ratio."""
    models = Models.over(spark, data_dir, settings)
    return strength.load_contrast(
        models["strength_weekly"], models["strength_daily"], models["acwr_daily"]
    )


def step_goal_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the days each subject met the step goal, with their current and longest streak."""
    models = Models.over(spark, data_dir, settings)
    return steps.goal_streaks(models["subjects"], models["steps_daily"], settings)


def steps_daily_home_zone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum daily steps in each subject's home time zone."""
    inputs = Inputs(spark, data_dir)
    return steps.home_zone_days(inputs["subjects"], inputs["raw_steps"], settings)
