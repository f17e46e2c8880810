"""Typed, deduplicated data points that feed every mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pacemill.functions.dates import in_history_range, elapsed_minutes
from pacemill.operators.dedup import deduplicate_by_rank, newest_first
from pacemill.settings import Settings
from pacemill.sources.payloads import (
    EXERCISE,
    STEPS,
    ZONE_MINUTES,
    DataType,
    may_contain,
    may_start_between,
    parse_fields,
)

CATEGORIES = ("walk", "power_walk", "strength", "other")

# Deduplication keys within a subject. Start times are compared as raw strings, and
# comparisons are null-safe.
POINT_KEYS = {
    EXERCISE: ("point_name",),
    STEPS: ("start_text",),
    ZONE_MINUTES: ("start_text", "heart_rate_zone"),
}

SESSION_MEASURES = (
    "start_time",
    "end_time",
    "exercise_type",
    "activity_name",
    "active_duration_sec",
    "calories_kcal",
    "distance_mm",
    "steps",
    "active_zone_minutes",
)
SESSION_FIELDS = (*SESSION_MEASURES, "notes", "source_app")
SESSION_COLUMNS = (
    "subject_id",
    "point_name",
    "start_time",
    "end_time",
    "exercise_type",
    "activity_name",
    "active_duration_sec",
    "calories_kcal",
    "distance_mm",
    "distance_km",
    "steps",
    "active_zone_minutes",
    "notes",
    "source_app",
)


def version_rank() -> Column:
    """Return the sort key for session versions: latest update first, then smallest raw payload."""
    return struct(newest_first("update_time").alias("edited"), "raw")


def is_eligible(data_type: DataType, settings: Settings) -> Column:
    """Return a predicate selecting the candidate rows that are eligible for staging.

    Only the preferred platform's steps are eligible. Other platforms report the same steps with
    timestamps milliseconds apart, which key-based deduplication cannot detect.
    """
    if data_type is not STEPS:
        return lit(True)
    is_preferred = may_contain(settings.platform) & col("platform").eqNullSafe(
        settings.platform
    )
    return is_preferred & col("start_text").isNotNull()


def parse_candidates(
    raw: DataFrame, data_type: DataType, settings: Settings, *fields: str
) -> DataFrame:
    """Parse ``fields`` and the fields needed for deduplication from every raw row."""
    dedup_fields = {EXERCISE: ["update_time"], STEPS: ["platform"]}.get(data_type, [])
    return parse_fields(
        raw, data_type, settings, *POINT_KEYS[data_type], *dedup_fields, *fields
    )


def deduplicate_points(
    df: DataFrame, data_type: DataType, *fields: str, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the top-ranked row for each point within each group of the ``per`` columns.

    The smallest raw payload breaks ties, so row order and duplicates do not affect the choice.
    """
    keys = ["subject_id", *POINT_KEYS[data_type], *per]
    if data_type is not EXERCISE:
        # These derive from start_text. Keying on them lets date filters push below the shuffle.
        keys = [
            name for name in ("start_time", "activity_date") if name in fields
        ] + keys
    rank = version_rank() if data_type is EXERCISE else col("raw")
    return deduplicate_by_rank(
        df, keys, rank, [name for name in fields if name not in keys]
    )


def stage_points(
    raw: DataFrame, data_type: DataType, settings: Settings, *fields: str
) -> DataFrame:
    """Return one row per point, with its subject ID, key columns and ``fields``."""
    # Joins push this filter down into only some plan branches. Applying it up front keeps the
    # branches identical, so they reuse a single parse and shuffle.
    non_null_df = raw.filter(col("subject_id").isNotNull())
    eligible_df = parse_candidates(non_null_df, data_type, settings, *fields).filter(
        is_eligible(data_type, settings)
    )
    return deduplicate_points(eligible_df, data_type, *fields).select(
        "subject_id", *POINT_KEYS[data_type], *fields
    )


def with_distance_km(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn("distance_km", col("distance_mm") / 1e6)


def stage_steps(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the preferred platform's step intervals, deduplicated by subject and start text."""
    return stage_points(raw, STEPS, settings, "start_time", "end_time", "steps")


def stage_zone_minutes(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return active-zone intervals, deduplicated by subject, start text and heart-rate zone."""
    return stage_points(raw, ZONE_MINUTES, settings, "start_time", "end_time", "value")


def stage_exercise(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return each session's latest version. A subject's unnamed points count as one session."""
    staged_df = stage_points(raw, EXERCISE, settings, *SESSION_FIELDS)
    return with_distance_km(staged_df).select(*SESSION_COLUMNS)


def _stage_dated_points(
    raw: DataFrame, data_type: DataType, measure: str, settings: Settings
) -> DataFrame:
    """Stage points in the history range. Duplicates share a date, so prefilter before parsing."""
    prefiltered_df = raw.filter(
        may_start_between(settings.history_start, settings.yesterday)
    )
    return stage_points(
        prefiltered_df, data_type, settings, "activity_date", measure
    ).filter(in_history_range(settings))


def dated_steps(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return step points in the history range, each assigned to its local start date."""
    return _stage_dated_points(raw, STEPS, "steps", settings)


def dated_zone_minutes(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return zone points in the history range, each assigned to its local start date."""
    return _stage_dated_points(raw, ZONE_MINUTES, "value", settings)


def dated_sessions(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return classified sessions in the history range, dated by their latest version."""
    staged_df = stage_points(
        raw, EXERCISE, settings, "activity_date", *SESSION_MEASURES
    )
    return classify_sessions(
        with_distance_km(staged_df).filter(in_history_range(settings)), settings
    )


def classify_sessions(sessions_df: DataFrame, settings: Settings) -> DataFrame:
    """Add each session's ``duration_minutes``, ``intensity`` and ``category``.

    Intensity is zone minutes per active minute, with the denominator clamped to at least 1. A walk
    with null intensity is classified as ``walk``.
    """
    active_minutes = col("active_duration_sec") / 60
    intensity = col("active_zone_minutes") / when(active_minutes < 1, 1).otherwise(
        active_minutes
    )
    is_walk = col("exercise_type") == "WALKING"
    category = (
        when(col("exercise_type") == "STRENGTH_TRAINING", "strength")
        .when(is_walk & (intensity >= settings.power_walk_intensity), "power_walk")
        .when(is_walk, "walk")
        .otherwise("other")
    )
    return sessions_df.withColumns(
        {
            "duration_minutes": elapsed_minutes("start_time", "end_time"),
            "intensity": intensity,
            "category": category,
        }
    )
