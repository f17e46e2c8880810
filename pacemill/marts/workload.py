"""The acute:chronic workload ratio (ACWR): 7-day average training load over the 28-day average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    lead,
    min_by,
    row_number,
    try_divide,
    when,
)

from pacemill.functions.measures import acwr_zone, total
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import union_all
from pacemill.operators.series import (
    fill_gaps,
    join_to_grid,
    find_runs,
    subject_date_window,
    trailing_window,
)

ACUTE_DAYS = 7
CHRONIC_DAYS = 28


def observed_days(
    load_daily: DataFrame, steps_daily: DataFrame, exercise_daily: DataFrame
) -> DataFrame:
    """Return one row per subject and day with synced data, including ``load`` where available.

    The inputs contribute at most three rows per subject and day, so a single shuffle by subject
    serves both this aggregation and the downstream windows.
    """
    days_df = union_all(
        [
            load_daily,
            steps_daily.select(*DAY_KEY),
            exercise_daily.select(*DAY_KEY).distinct(),
        ]
    )
    return (
        days_df.repartition("subject_id")
        .groupBy(*DAY_KEY)
        .agg(F.max("load").alias("load"))
    )


def rolling_ratio(load_df: DataFrame) -> DataFrame:
    """Compute the acute and chronic rolling means of daily ``load`` and their ratio.

    Missing days are filled as rest days with load 0; omitting them would inflate the means.
    The ratio is null until the chronic window is full, and whenever that window has no load.
    """
    has_full_window = row_number().over(subject_date_window()) >= CHRONIC_DAYS
    return (
        fill_gaps(load_df, ["load"])
        .withColumns(
            {
                "acute_7d": avg("load").over(trailing_window(ACUTE_DAYS)),
                "chronic_28d": avg("load").over(trailing_window(CHRONIC_DAYS)),
            }
        )
        .withColumn(
            "acwr", when(has_full_window, try_divide("acute_7d", "chronic_28d"))
        )
    )


def acwr_daily(
    load_daily: DataFrame, steps_daily: DataFrame, exercise_daily: DataFrame
) -> DataFrame:
    """Compute the ACWR for every day from each subject's first to last synced day."""
    return rolling_ratio(observed_days(load_daily, steps_daily, exercise_daily))


def sync_gaps(observed_df: DataFrame) -> DataFrame:
    """Return the gaps between observed days, which the ACWR treats as rest days."""
    gap_start = date_add("activity_date", 1)
    gap_end = date_sub(lead("activity_date").over(subject_date_window()), 1)
    return (
        observed_df.select(
            "subject_id", gap_start.alias("gap_start"), gap_end.alias("gap_end")
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start").cast("bigint") + 1)
        .filter(col("gap_days") > 0)
    )


def zone_episodes(acwr_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days that a subject spent in the same ACWR zone."""
    runs_df = find_runs(
        acwr_df,
        acwr_zone(col("acwr")),
        F.max("acwr").alias("peak_acwr"),
        total("load").alias("total_load"),
    )
    return runs_df.filter(col("state").isNotNull()).select(
        "subject_id",
        col("first").alias("first_day"),
        col("last").alias("last_day"),
        col("state").alias("zone"),
        col("length").alias("episode_days"),
        "peak_acwr",
        "total_load",
    )


def overload_alerts(acwr_df: DataFrame) -> DataFrame:
    """Return one alert per overload episode, with the date and metrics of its first day."""
    metric_columns = ("acwr", "acute_7d", "chronic_28d")
    first_day_metrics = [
        min_by(name, "activity_date").alias(name) for name in metric_columns
    ]
    runs_df = find_runs(acwr_df, acwr_zone(col("acwr")), *first_day_metrics)
    return runs_df.filter(col("state") == "over").select(
        "subject_id",
        col("first").alias("alert_date"),
        *metric_columns,
        col("length").alias("overload_days"),
    )


def daily_overview(
    acwr_df: DataFrame, steps_daily: DataFrame, exercise_daily: DataFrame
) -> DataFrame:
    """Return steps, exercise minutes, load and ACWR for each subject and calendar day."""
    minutes_df = exercise_daily.groupBy(*DAY_KEY).agg(
        total("duration_minutes").alias("exercise_minutes")
    )
    overview_df = join_to_grid(
        join_to_grid(acwr_df, steps_daily, DAY_KEY), minutes_df, DAY_KEY
    )
    return overview_df.select(*DAY_KEY, "steps", "exercise_minutes", "load", "acwr")
