"""Streaming monitors over all three raw tables for daily completeness and overload alerts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add
from pyspark.sql.streaming import StreamingQuery

from pacemill.functions.dates import in_history_range
from pacemill.marts.catalog import MARTS
from pacemill.marts.daily import DAY_KEY
from pacemill.marts.workload import overload_alerts
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.plans.incremental import replace_changed_partitions
from pacemill.plans.refresh import refresh_changed
from pacemill.quality.freshness import (
    aggregate_signals,
    judged,
    extract_freshness_signals,
)
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.payloads import (
    DATA_TYPES,
    EXERCISE,
    STEPS,
    ZONE_MINUTES,
    DataType,
)
from pacemill.sources.warehouse import Warehouse
from pacemill.staging.points import SESSION_MEASURES, parse_candidates
from pacemill.streaming.runner import Feed, MicroBatch, start_stream

BATCH_SIGNALS = "batch_signals"
DAY_STATUS = "day_status"
OVERLOAD_ALERTS = "overload_alerts"
ACWR_MARTS = (*MARTS["acwr_daily"].inputs, "acwr_daily")
# Fields read by the daily marts. They are stored with the raw JSON so it is parsed only once.
MEASURES = {EXERCISE: SESSION_MEASURES, STEPS: ("steps",), ZONE_MINUTES: ("value",)}


def update_day_status(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append the batch's freshness signals and re-evaluate affected days from all stored signals."""
    appended_df = warehouse.append(
        BATCH_SIGNALS, aggregate_signals(batch.rows), "activity_date"
    )
    pending_df = appended_df.unionByName(
        warehouse.read_days(BATCH_SIGNALS, batch.new_days)
    )
    affected_keys = BroadcastKeySet(
        pending_df.filter(in_history_range(batch.settings)).select(*DAY_KEY),
        "activity_date",
    )
    signals_df = aggregate_signals(
        affected_keys.inside(warehouse.read_days(BATCH_SIGNALS, affected_keys.days))
    )
    warehouse.replace_keys(DAY_STATUS, judged(signals_df), affected_keys)


def update_overload_alerts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Refresh the ACWR marts from the batch and recompute alerts for the affected subjects.

    Late-arriving data can create, shift, extend or retract an alert; replacement handles all four.
    """

    def append_raw_rows(data_type: DataType) -> tuple[str, DataFrame]:
        raw = data_type.rows_of(batch.rows)
        parsed_df = parse_candidates(
            raw, data_type, batch.settings, "activity_date", *MEASURES[data_type]
        )
        if data_type.table in warehouse:
            # Preserve the schema of a table that was created without these fields.
            parsed_df = parsed_df.select(
                *warehouse.read_days(data_type.table, []).columns
            )
        appended_df = warehouse.append(data_type.table, parsed_df, "activity_date")
        return data_type.table, appended_df.unionByName(
            warehouse.read_days(data_type.table, batch.new_days)
        )

    pending_by_table = dict(
        run_in_parallel(
            warehouse.spark,
            [partial(append_raw_rows, data_type) for data_type in DATA_TYPES],
        )
    )
    affected_df = refresh_changed(
        warehouse, warehouse, pending_by_table, batch.settings, ACWR_MARTS
    )
    if OVERLOAD_ALERTS not in warehouse:
        warehouse.write(
            OVERLOAD_ALERTS, overload_alerts(warehouse["acwr_daily"]), "alert_date"
        )
    elif changed_days := warehouse.changed_days("acwr_daily", warehouse.reopen()):
        _recompute_alerts(
            warehouse,
            BroadcastKeySet(affected_df.select("subject_id")),
            min(changed_days),
        )


def _recompute_alerts(
    warehouse: Warehouse, subject_keys: BroadcastKeySet, first_changed_date: date
) -> None:
    """Recompute the subjects' alerts that end on or after the day before ``first_changed_date``."""
    is_affected = (
        date_add("alert_date", col("overload_days").cast("int")) >= first_changed_date
    )
    old_alerts_df = subject_keys.inside(warehouse[OVERLOAD_ALERTS].filter(is_affected))
    start_date = min(
        first_changed_date,
        old_alerts_df.agg(F.min("alert_date")).first()[0] or date.max,
    )
    acwr_df = subject_keys.inside(
        warehouse["acwr_daily"].filter(col("activity_date") >= start_date)
    )
    new_alerts_df = overload_alerts(acwr_df).filter(is_affected)
    replace_changed_partitions(
        warehouse, OVERLOAD_ALERTS, "alert_date", old_alerts_df, new_alerts_df
    )


def stream_day_status(
    feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Start a stream that keeps ``day_status`` in sync with the freshness check for days with data."""
    source_df = extract_freshness_signals(
        feed.raw_tables(warehouse.spark, DATA_TYPES), settings
    )
    return start_stream(
        DAY_STATUS, source_df, update_day_status, feed, warehouse, settings
    )


def stream_overload_alerts(
    feed: Feed, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Start a stream that keeps ``overload_alerts`` up to date. Requires a dedicated warehouse."""
    source_df = union_all(
        data_type.tagged(feed.table(warehouse.spark, data_type.table))
        for data_type in DATA_TYPES
    )
    return start_stream(
        OVERLOAD_ALERTS, source_df, update_overload_alerts, feed, warehouse, settings
    )
