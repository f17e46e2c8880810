"""Reconciliation checks that measure the effect of staging rules and verify their assumptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    try_subtract,
    when,
)

from pacemill.functions.dates import MICROS_PER_SECOND, in_history_range, local_date
from pacemill.functions.measures import total_or_zero
from pacemill.operators.dedup import deduplicate_by_rank
from pacemill.operators.intervals import sum_points_in_intervals, flag_near_anchor
from pacemill.settings import Settings
from pacemill.sources.payloads import STEPS, DataType, parse_fields
from pacemill.staging.points import parse_candidates, is_eligible, deduplicate_points


def reconcile_row_counts(
    raw: DataFrame, data_type: DataType, settings: Settings
) -> DataFrame:
    """Count each subject's raw rows as filtered, duplicate, undated, out of range or counted."""
    candidates_df = parse_candidates(
        raw, data_type, settings, "activity_date"
    ).withColumn("passed", is_eligible(data_type, settings))
    passed, copies = col("passed"), col("copies")
    return (
        deduplicate_points(candidates_df, data_type, "activity_date", per=["passed"])
        .groupBy(lit(data_type.name).alias("data_type"), "subject_id")
        .agg(
            F.sum(copies).alias("raw_rows"),
            total_or_zero(when(~passed, copies)).alias("filtered_rows"),
            total_or_zero(when(passed, copies - 1)).alias("duplicate_rows"),
            count_if(passed & col("activity_date").isNull()).alias("undated_rows"),
            count_if(passed & ~in_history_range(settings)).alias("out_of_range_rows"),
            count_if(passed & in_history_range(settings)).alias("counted_rows"),
        )
    )


def compute_civil_date_drift(df: DataFrame) -> DataFrame:
    """Count rows by data type, subject and offset in days from local date to civil date.

    Ingestion overwrites by civil date while the marts aggregate by local date, so the offset
    bounds the range of mart dates an overwrite can affect.
    """
    drift = datediff("civil_date", "activity_date").alias("drift_days")
    return df.groupBy("data_type", "subject_id", drift).agg(
        count("*").alias("raw_rows")
    )


def compute_arrival_delays(df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the distribution of arrival lag in days, to check that the lookback is sufficient."""
    lag_days = datediff(local_date("loaded_at", settings.time_zone), "activity_date")
    lag_counts_df = (
        df.filter(col("activity_date").isNotNull())
        .groupBy("data_type", lag_days.alias("lag_days"))
        .agg(
            count("*").alias("raw_rows"),
            count_distinct("subject_id").alias("subject_count"),
        )
    )
    # Window partitions hold one row per distinct lag, so the date range bounds their size.
    type_window = Window.partitionBy("data_type")
    running_total = F.sum("raw_rows").over(type_window.orderBy("lag_days"))
    return lag_counts_df.withColumns(
        {
            "cumulative_share": running_total / F.sum("raw_rows").over(type_window),
            "beyond_lookback": col("lag_days") > settings.lookback_days,
        }
    )


def cross_platform_steps(raw_steps: DataFrame, settings: Settings) -> DataFrame:
    """Summarize the steps dropped by the platform filter, per subject and non-preferred platform.

    A point is mirrored if a preferred-platform point starts within one second of it. Mirrored
    steps would have been double-counted; unmatched steps are lost.
    """
    keys = ("start_time", "subject_id", "platform", "start_text")
    is_preferred = col("platform") == settings.platform
    parsed_df = parse_fields(
        raw_steps, STEPS, settings, "platform", "start_text", "start_time", "steps"
    )
    # Preferred points only need their start time, so avoid shuffling the payload as a tiebreaker.
    rank = when(is_preferred, "").otherwise(col("raw"))
    points_df = deduplicate_by_rank(
        parsed_df.dropna(subset=["platform", "start_time"]), keys, rank, ["steps"]
    )
    is_mirrored = col("is_near")
    steps = col("steps")
    return (
        flag_near_anchor(points_df, is_preferred, MICROS_PER_SECOND)
        .groupBy("subject_id", "platform")
        .agg(
            count("*").alias("points"),
            count_if(is_mirrored).alias("mirrored_points"),
            total_or_zero(when(is_mirrored, steps)).alias("mirrored_steps"),
            total_or_zero(when(~is_mirrored, steps)).alias("unmatched_steps"),
        )
    )


def reconcile_session_zone_minutes(
    sessions_df: DataFrame, zone_points_df: DataFrame
) -> DataFrame:
    """Compare each session's reported zone minutes with the zone points recorded during it.

    Training load uses only zone points, so a positive ``gap_azm`` is load missing from the marts.
    """
    reported = col("active_zone_minutes")
    measured = col("total")
    intervals_df = sessions_df.select(
        "subject_id", "point_name", reported, "start_time", "end_time"
    )
    return sum_points_in_intervals(intervals_df, zone_points_df, "value").select(
        "subject_id",
        "point_name",
        reported.alias("reported_azm"),
        col("points").alias("zone_points"),
        measured.alias("measured_azm"),
        try_subtract(reported, measured).alias("gap_azm"),
        coalesce((reported > 0) & (col("points") == 0), lit(False)).alias(
            "points_missing"
        ),
    )
