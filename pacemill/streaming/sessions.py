"""Streaming aggregation of daily minutes by category, handling retroactive session edits."""

from pyspark.sql.functions import array, col, count, explode
from pyspark.sql.streaming import StreamingQuery

from pacemill.functions.dates import in_history_range
from pacemill.functions.measures import total
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import BroadcastKeySet
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.payloads import EXERCISE
from pacemill.sources.warehouse import Warehouse
from pacemill.staging.points import classify_sessions
from pacemill.staging.sessions import (
    CURRENT_SESSIONS,
    upsert_sessions,
    get_latest_session_versions,
)
from pacemill.streaming.runner import Feed, MicroBatch, start_stream

CATEGORY_MINUTES = "category_minutes"


def update_category_minutes(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the batch's sessions, then recompute totals for each change's old and new dates."""
    updates_df = materialize(get_latest_session_versions(batch.rows, batch.settings))
    applied_df = upsert_sessions(warehouse, updates_df).filter(
        col("action") != "ignored"
    )
    old_and_new_dates = explode(array("old_date", "activity_date")).alias(
        "activity_date"
    )
    affected_df = applied_df.select("subject_id", old_and_new_dates).unionByName(
        warehouse.read_days(CURRENT_SESSIONS, batch.new_days).select(*DAY_KEY)
    )
    day_keys = BroadcastKeySet(
        affected_df.filter(in_history_range(batch.settings)), "activity_date"
    )
    sessions_df = day_keys.inside(warehouse.read_days(CURRENT_SESSIONS, day_keys.days))
    minutes_df = (
        classify_sessions(sessions_df, batch.settings)
        .groupBy(*DAY_KEY, "category")
        .agg(
            count("*").alias("session_count"),
            total("duration_minutes").alias("duration_minutes"),
        )
    )
    warehouse.replace_keys(CATEGORY_MINUTES, minutes_df, day_keys)


def stream_category_minutes(
    feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Maintain ``category_minutes`` from the latest version of each session received so far."""
    source_df = feed.table(warehouse.spark, EXERCISE.table)
    return start_stream(
        CATEGORY_MINUTES, source_df, update_category_minutes, feed, warehouse, settings
    )
