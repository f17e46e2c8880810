"""Streaming deduplication and daily aggregation of step and zone points."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from pacemill.functions.dates import in_history_range
from pacemill.functions.measures import total
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.dedup import deduplicate_by_rank
from pacemill.operators.joins import BroadcastKeySet, join_null_safe, union_all
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.payloads import STEPS, ZONE_MINUTES
from pacemill.sources.warehouse import Warehouse
from pacemill.staging.points import POINT_KEYS, parse_candidates, is_eligible
from pacemill.streaming.runner import Feed, MicroBatch, start_stream

UNIQUE_POINTS = "unique_points"
DAILY_TOTALS = "daily_totals"
LIVE_TOTALS = "live_totals"
# State table for each totals table, holding every point received, including duplicates.
COPIES_TABLES = {DAILY_TOTALS: "point_copies", LIVE_TOTALS: "live_copies"}

AMOUNT_FIELD = {STEPS: "steps", ZONE_MINUTES: "value"}
POINT_KEY = (
    "subject_id",
    "start_text",
    "heart_rate_zone",
    "data_type",
    "activity_date",
)


def parse_eligible_points(
    raw_tables: Tables, settings: Settings, *fields: str
) -> DataFrame:
    """Parse the step and zone rows eligible for staging, with their ``amount`` and ``fields``."""
    return union_all(
        parse_candidates(
            raw_tables[data_type.table],
            data_type,
            settings,
            "activity_date",
            amount_col,
            *fields
        )
        .filter(is_eligible(data_type, settings))
        .select(
            *DAY_KEY, *POINT_KEYS[data_type], *fields, col(amount_col).alias("amount")
        )
        .transform(data_type.tagged)
        for data_type, amount_col in AMOUNT_FIELD.items()
    )


def _aggregate_daily_totals(points_df: DataFrame) -> DataFrame:
    """Compute the ``total`` and number of ``points`` per ``measure``, subject and day."""
    measure = when(col("data_type") == STEPS.name, "steps").otherwise("load")
    return points_df.groupBy(measure.alias("measure"), *DAY_KEY).agg(
        total("amount").alias("total"), count("*").alias("points")
    )


def _deduplicate_copies(df: DataFrame, *value_cols: str) -> DataFrame:
    return deduplicate_by_rank(df, POINT_KEY, col("raw"), value_cols).drop("copies")


def append_new_points(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append points not seen in any earlier batch. Existing rows are never updated.

    A point's date is derived from its start time, so only the batch's own dates need to be
    checked for duplicates.
    """
    points_df = _deduplicate_copies(batch.rows, "start_time", "end_time", "amount")
    if UNIQUE_POINTS in warehouse:
        points_df = materialize(points_df)
        day_keys = BroadcastKeySet(points_df.select(*DAY_KEY), "activity_date")
        existing_df = day_keys.inside(
            warehouse.read_days(UNIQUE_POINTS, day_keys.days)
        ).select(*POINT_KEY)
        points_df = join_null_safe(points_df, existing_df, POINT_KEY, "left_anti")
    warehouse.append(UNIQUE_POINTS, points_df, "activity_date")


def update_totals(table: str, warehouse: Warehouse, batch: MicroBatch) -> None:
    """Recompute totals for the subject-days affected by the batch, from all points received.

    A later duplicate may supersede an earlier one, so totals cannot simply be incremented.
    Late-arriving points follow the same path as on-time points and backfill their day.
    """
    appended_df = warehouse.append(COPIES_TABLES[table], batch.rows, "activity_date")
    affected_df = appended_df.unionByName(
        warehouse.read_days(COPIES_TABLES[table], batch.new_days)
    )
    day_keys = BroadcastKeySet(
        affected_df.filter(in_history_range(batch.settings)).select(*DAY_KEY),
        "activity_date",
    )
    points_df = _deduplicate_copies(
        day_keys.around(warehouse.read_days(COPIES_TABLES[table], day_keys.days)),
        "amount",
    )
    warehouse.replace_keys(
        table, day_keys.inside(_aggregate_daily_totals(points_df)), day_keys
    )


def stream_unique_points(
    feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Stream step and zone points into ``unique_points``, dropping duplicates however late."""
    raw_tables = feed.raw_tables(warehouse.spark, AMOUNT_FIELD)
    source_df = parse_eligible_points(
        raw_tables, settings, "start_time", "end_time", "raw"
    )
    return start_stream(
        UNIQUE_POINTS, source_df, append_new_points, feed, warehouse, settings
    )


def _start_totals_stream(
    table: str, feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    source_df = parse_eligible_points(
        feed.raw_tables(warehouse.spark, AMOUNT_FIELD), settings, "raw"
    )
    return start_stream(
        table, source_df, partial(update_totals, table), feed, warehouse, settings
    )


def stream_daily_totals(
    feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Maintain ``daily_totals`` with the daily steps and load of all points received so far."""
    return _start_totals_stream(DAILY_TOTALS, feed, warehouse, settings)


def stream_live_totals(
    feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Maintain ``live_totals`` with daily totals that include the current, incomplete day."""
    one_day, get_today = timedelta(1), feed.today
    next_day_feed = replace(feed, today=get_today and (lambda: get_today() + one_day))
    next_day_settings = replace(settings, run_date=settings.run_date + one_day)
    return _start_totals_stream(
        LIVE_TOTALS, next_day_feed, warehouse, next_day_settings
    )
