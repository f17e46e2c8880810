"""Track retroactive session edits with a version history and a table of current versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pacemill.functions.dates import collect_distinct_dates
from pacemill.operators.joins import BroadcastKeySet, join_null_safe
from pacemill.operators.ordered import with_range_partitioned_window
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.payloads import EXERCISE
from pacemill.sources.warehouse import Warehouse
from pacemill.staging.points import (
    SESSION_COLUMNS,
    SESSION_FIELDS,
    parse_candidates,
    version_rank,
    deduplicate_points,
    with_distance_km,
)

CURRENT_SESSIONS = "current_sessions"
SESSION_KEY = ("subject_id", "point_name")

# Stored alongside the staged columns for partitioning and for ranking against incoming versions.
METADATA_COLUMNS = ("activity_date", "update_time", "raw")


def build_edit_history(raw: DataFrame, settings: Settings) -> DataFrame:
    """Build an SCD Type 2 history of named sessions, with each version valid until the next edit.

    ``moved_day`` flags edits that change the activity date, which a per-day refresh would miss.
    """
    fields = ("activity_date", "exercise_type", "calories_kcal")
    candidates_df = parse_candidates(raw, EXERCISE, settings, *fields)
    edits_df = candidates_df.dropna(subset=["point_name", "update_time"])
    versions_df = with_range_partitioned_window(
        deduplicate_points(edits_df, EXERCISE, *fields, per=["update_time"]).drop(
            "copies"
        ),
        SESSION_KEY,
        ["update_time"],
        totals={"version_no": lit(1)},
        previous={"previous_date": col("activity_date")},
        following={"valid_to": col("update_time")},
    )
    date_changed = (col("version_no") > 1) & ~col("activity_date").eqNullSafe(
        col("previous_date")
    )
    return versions_df.select(
        *SESSION_KEY,
        col("version_no").cast("int"),
        col("update_time").alias("valid_from"),
        "valid_to",
        *fields,
        date_changed.alias("moved_day"),
    )


def get_latest_session_versions(
    raw: DataFrame, settings: Settings, *batch_columns: str
) -> DataFrame:
    """Return the latest version of each session in ``raw``, grouped by ``batch_columns``."""
    fields = (*SESSION_FIELDS, *METADATA_COLUMNS)
    latest_df = deduplicate_points(
        parse_candidates(raw, EXERCISE, settings, *fields),
        EXERCISE,
        *fields,
        per=batch_columns,
    )
    return with_distance_km(latest_df).select(
        *batch_columns, *SESSION_COLUMNS, *METADATA_COLUMNS
    )


def upsert_sessions(warehouse: Warehouse, source_df: DataFrame) -> DataFrame:
    """Upsert one source row per session into the current sessions table. The caller must commit.

    A stored version is replaced only if strictly outranked, so late and replayed batches are safe.

    Args:
        source_df: Output of :func:`get_latest_session_versions`. Read twice, so materialize it.

    Returns:
        The source rows with their ``action`` (``inserted``, ``updated`` or ``ignored``) and the
        ``old_date`` of the previously stored version.
    """
    source_keys = BroadcastKeySet(source_df.select(*SESSION_KEY))
    target_df = source_df.limit(0)
    if CURRENT_SESSIONS in warehouse:
        # Scan only the key columns to find the partitions with matching sessions.
        days = collect_distinct_dates(
            source_keys.inside(warehouse[CURRENT_SESSIONS]), "activity_date"
        )
        target_df = warehouse.read_days(CURRENT_SESSIONS, days)
    matched_df = source_keys.inside(target_df).select(
        *SESSION_KEY,
        version_rank().alias("old_rank"),
        col("activity_date").alias("old_date"),
    )
    action = (
        when(col("old_rank").isNull(), "inserted")
        .when(version_rank() < col("old_rank"), "updated")
        .otherwise("ignored")
    )
    joined_df = join_null_safe(source_df, matched_df, SESSION_KEY, "left")
    actions_df = materialize(joined_df.withColumn("action", action).drop("old_rank"))

    updated_df = actions_df.filter(col("action") == "updated")
    old_date = col("old_date").alias("activity_date")
    stale_keys = BroadcastKeySet(
        updated_df.select(*SESSION_KEY, old_date), "activity_date"
    )
    upserts_df = actions_df.filter(col("action") != "ignored").select(
        *source_df.columns
    )
    warehouse.merge(
        CURRENT_SESSIONS,
        upserts_df,
        "activity_date",
        stale_keys.days,
        stale_keys.outside,
    )
    return actions_df
