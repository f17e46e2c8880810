"""Replace fetched days in the raw tables with delete-and-insert semantics.

Applied sequentially, each loaded window would delete its subject's rows for that civil day and
then append its points. Equivalently, a row is kept unless a later window covers its civil date.
That rule needs a join instead of a loop and is independent of the order in which windows arrive,
so backfills and streams can batch windows arbitrarily.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from pacemill.functions.dates import local_date
from pacemill.functions.measures import total_or_zero
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_index import update_index
from pacemill.ingest.raw_tables import (
    changes_table_name,
    prepare_fetched_rows,
    record_changes,
)
from pacemill.ingest.windows import WINDOW_KEY
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.operators.ordered import with_range_partitioned_window
from pacemill.session import run_in_parallel, materialize
from pacemill.sources.payloads import DATA_TYPES, DataType
from pacemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# One row per loaded or skipped window, committed atomically with that window's data changes.
WINDOW_LOG_TABLE = "ingest_log"

STORED_DAY_KEY = ("subject_id", "data_type", "civil_date")
LOAD_ORDER_COLUMNS = ("loaded_at", "run_id", "window_no")
_WINDOW_TO_RAW_COLUMNS = {"civil_day": "civil_date", "started_at": "loaded_at"}
_LATEST_COLUMN_NAMES = {name: f"last_{name}" for name in LOAD_ORDER_COLUMNS}


def count_replaced_rows(windows: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute ``deleted_rows`` and ``inserted_rows`` per loaded window, as if applied in load order.

    Args:
        rows: The existing rows plus the rows that the windows insert, with ``data_type``.
            Rows not fetched by a run have a null ``run_id`` and sort before every window.
    """
    loads = windows.withColumnsRenamed(_WINDOW_TO_RAW_COLUMNS).select(
        *STORED_DAY_KEY, *LOAD_ORDER_COLUMNS, "points"
    )
    fetched_at = when(col("run_id").isNotNull(), col("loaded_at"))
    batches = (
        rows.withColumn("loaded_at", fetched_at)
        .groupBy(*STORED_DAY_KEY, *LOAD_ORDER_COLUMNS)
        .agg(count("*").alias("rows"))
        .join(loads.select(*STORED_DAY_KEY).distinct(), list(STORED_DAY_KEY))
    )
    # A window has null ``rows``, so it sorts just before its own points. Each batch of rows
    # is then counted as deleted by the next window for the same day.
    is_window = col("rows").isNull()
    events = with_range_partitioned_window(
        union_all([loads, batches]),
        STORED_DAY_KEY,
        [*LOAD_ORDER_COLUMNS, "rows"],
        totals={"windows_so_far": is_window.cast("int")},
    )
    load_no = col("windows_so_far") + (~is_window).cast("int")
    return (
        events.groupBy(*STORED_DAY_KEY, load_no)
        .agg(
            F.max(when(is_window, struct(*LOAD_ORDER_COLUMNS, "points"))).alias(
                "window"
            ),
            total_or_zero("rows").alias("deleted_rows"),
        )
        .filter(col("window").isNotNull())
        .select(
            "window.run_id",
            "data_type",
            col("civil_date").alias("civil_day"),
            "subject_id",
            "deleted_rows",
            col("window.points").alias("inserted_rows"),
            col("window.loaded_at").alias("started_at"),
            "window.window_no",
        )
    )


def _read_log_since_start(warehouse: Warehouse, pull: Pull) -> DataFrame:
    """Read only the log partitions that can contain this pull's windows or later ones."""
    return warehouse[WINDOW_LOG_TABLE].filter(col("started_on") >= pull.first_start)


def get_pending_windows(warehouse: Warehouse, pull: Pull) -> DataFrame:
    """Return the pull's loaded and skipped windows that are not yet in the window log."""
    finished = pull.finished.select(
        *WINDOW_KEY, "subject_id", "started_at", "window_no", "outcome", "points"
    )
    if WINDOW_LOG_TABLE not in warehouse:
        return finished
    return finished.join(
        _read_log_since_start(warehouse, pull), [*WINDOW_KEY, "subject_id"], "left_anti"
    )


def apply_pull(warehouse: Warehouse, pull: Pull, only: Column | None = None) -> bool:
    """Apply the pull's pending windows to the raw tables and return whether anything was written.

    The caller must commit. Deletes, appends and log entries then become visible atomically, so
    an interruption can never leave a day deleted but not reloaded.

    Args:
        only: Optional filter condition selecting which pending windows to apply.
    """
    pending = get_pending_windows(warehouse, pull)
    windows = materialize(pending if only is None else pending.filter(only))
    if all(kind.table in warehouse for kind in DATA_TYPES) and windows.isEmpty():
        return False

    loaded = windows.filter(col("outcome") == "load")
    fetched_rows, replaced_keys = run_in_parallel(
        warehouse.spark,
        [
            partial(
                materialize, prepare_fetched_rows(pull.points(loaded), pull.settings)
            ),
            partial(BroadcastKeySet, _get_latest_window_per_day(windows), "civil_date"),
        ],
    )
    latest_windows = replaced_keys
    if WINDOW_LOG_TABLE in warehouse:
        # A logged window with a null subject_id must not supersede any rows.
        logged = _read_log_since_start(warehouse, pull).filter(
            col("subject_id").isNotNull()
        )
        latest_windows = BroadcastKeySet(
            _get_latest_window_per_day(union_all([windows, logged])), "civil_date"
        )
    new_rows = _drop_superseded_rows(
        latest_windows.join(fetched_rows, STORED_DAY_KEY, "left")
    )
    days = replaced_keys.days
    existing_dfs = [
        replaced_keys.join(
            kind.tagged(warehouse.read_days(kind.table, days)),
            STORED_DAY_KEY,
            "left_semi",
        )
        for kind in DATA_TYPES
        if kind.table in warehouse
    ]
    affected_rows = union_all([fetched_rows, *existing_dfs])
    if any(changes_table_name(kind) in warehouse for kind in DATA_TYPES):
        # Materialize the keys so the window log and change logs share one scan of the stored days.
        affected_rows = materialize(
            affected_rows.select(
                *STORED_DAY_KEY, *LOAD_ORDER_COLUMNS, "activity_date", "point_name"
            )
        )

    def replace_days(kind: DataType) -> None:
        def drop_replaced(rows: DataFrame) -> DataFrame:
            return kind.rows_of(
                _drop_superseded_rows(
                    replaced_keys.join(kind.tagged(rows), STORED_DAY_KEY, "left")
                )
            )

        warehouse.merge(
            kind.table,
            kind.rows_of(new_rows),
            "civil_date",
            days,
            drop_replaced,
            regroup=False,
        )
        update_index(warehouse, kind, kind.rows_of(fetched_rows))
        record_changes(warehouse, kind, kind.rows_of(affected_rows))

    write_tasks = [partial(replace_days, kind) for kind in DATA_TYPES]
    run_in_parallel(
        warehouse.spark,
        [*write_tasks, partial(_log_windows, warehouse, windows, affected_rows)],
    )
    return True


def _get_latest_window_per_day(windows: DataFrame) -> DataFrame:
    return (
        windows.filter(col("outcome") == "load")
        .withColumnsRenamed(_WINDOW_TO_RAW_COLUMNS)
        .groupBy(*STORED_DAY_KEY)
        .agg(F.max(struct(*LOAD_ORDER_COLUMNS)).alias("last"))
        .select(
            *STORED_DAY_KEY,
            *[
                col("last")[name].alias(alias)
                for name, alias in _LATEST_COLUMN_NAMES.items()
            ],
        )
    )


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    """Drop rows superseded by their civil day's latest window, which must already be joined on."""
    latest_window = struct(
        *[col(alias).alias(name) for name, alias in _LATEST_COLUMN_NAMES.items()]
    )
    is_current = col("run_id").isNotNull() & (
        struct(*LOAD_ORDER_COLUMNS) >= latest_window
    )
    return rows.filter(latest_window["run_id"].isNull() | is_current).drop(
        *_LATEST_COLUMN_NAMES.values()
    )


def _log_windows(warehouse: Warehouse, windows: DataFrame, rows: DataFrame) -> None:
    """Append the windows and their row counts to the window log, and log the totals."""
    outcome = col("outcome")
    row_counts = count_replaced_rows(windows.filter(outcome == "load"), rows)
    entries = (
        union_all(
            [
                row_counts.withColumn("outcome", lit("load")),
                windows.filter(outcome == "skip"),
            ]
        )
        .drop("points")
        .fillna(0, ["deleted_rows", "inserted_rows"])
        .withColumn("started_on", local_date("started_at", "UTC"))
    )
    appended = warehouse.append(WINDOW_LOG_TABLE, entries, "started_on")
    if log.isEnabledFor(logging.INFO):
        for summary in summarize_window_log(appended).collect():
            log.info(
                "%s: %d days loaded, %d skipped, %d rows deleted, %d inserted", *summary
            )


def summarize_window_log(window_log: DataFrame) -> DataFrame:
    """Count loaded and skipped days and deleted and inserted rows per data type."""
    return window_log.groupBy("data_type").agg(
        count_if(col("outcome") == "load").alias("loaded_days"),
        count_if(col("outcome") == "skip").alias("skipped_days"),
        F.sum("deleted_rows").alias("deleted_rows"),
        F.sum("inserted_rows").alias("inserted_rows"),
    )
