"""Incremental refresh of stored marts, without rebuilding unchanged data."""

from collections import ChainMap
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from pacemill.functions.dates import date_range, in_history_range, in_dates
from pacemill.ingest.raw_index import (
    read_rows_covering_days,
    get_session_dates,
    read_session_versions,
)
from pacemill.ingest.raw_tables import change_columns, changes_table_name
from pacemill.marts.catalog import DAILY_MARTS, MARTS, Models, with_dependants
from pacemill.marts.daily import DAY_KEY
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.plans.build import write_marts
from pacemill.plans.incremental import INCREMENTAL_UPDATERS
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.payloads import DATA_TYPES, EXERCISE, DataType, parse_fields
from pacemill.sources.warehouse import Warehouse
from pacemill.staging.sessions import SESSION_KEY


def _get_dependent_daily_marts(
    data_type: DataType, candidates: Collection[str] = DAILY_MARTS
) -> list[str]:
    return [
        name
        for name in with_dependants([data_type.table])
        if name in DAILY_MARTS and name in candidates
    ]


def refresh_range(
    warehouse: Warehouse, raw: Tables, start: date, end: date, settings: Settings
) -> None:
    """Recompute and commit the daily mart partitions from ``start`` to ``end``, inclusive.

    Partitions in the range that no longer have rows are cleared.
    """
    range_settings = settings.covering(start, end)
    days = date_range(range_settings.history_start, range_settings.yesterday)
    overwrite_partitions = partial(
        warehouse.replace_dates, date_column="activity_date", days=days
    )

    def refresh_data_type(data_type: DataType) -> None:
        marts = Models(raw, range_settings).together(
            _get_dependent_daily_marts(data_type)
        )
        run_in_parallel(
            warehouse.spark,
            [partial(overwrite_partitions, *mart) for mart in marts.items()],
        )

    run_in_parallel(
        warehouse.spark,
        [partial(refresh_data_type, data_type) for data_type in DATA_TYPES],
    )
    warehouse.commit()


def get_affected_days(
    raw: Tables, changes_df: DataFrame, data_type: DataType, settings: Settings
) -> BroadcastKeySet:
    """Return the subject-day keys whose metrics may be affected by inserted or deleted rows.

    Deduplication may pick any version of a changed session, before or now, so all their days count.
    """
    columns = change_columns(data_type)
    points_df = parse_fields(changes_df, data_type, settings, *columns).select(*columns)
    if data_type is EXERCISE:
        session_keys = BroadcastKeySet(points_df.select(*SESSION_KEY))
        points_df = points_df.unionByName(
            session_keys.inside(get_session_dates(raw, settings))
        )
    return BroadcastKeySet(
        points_df.filter(in_history_range(settings)).select(*DAY_KEY), "activity_date"
    )


def get_raw_rows_for_days(
    days: BroadcastKeySet, raw: Tables, data_type: DataType, settings: Settings
) -> DataFrame:
    """Return the raw rows needed to recompute ``days``, including all versions of their sessions."""
    if data_type is EXERCISE:
        session_keys = BroadcastKeySet(
            days.inside(get_session_dates(raw, settings)).select(*SESSION_KEY)
        )
        return read_session_versions(raw, session_keys, settings)
    pruned_df = read_rows_covering_days(raw, data_type, days.days)
    return days.inside(
        parse_fields(pruned_df, data_type, settings, *change_columns(data_type))
    )


def refresh_changed(
    warehouse: Warehouse,
    raw: Tables,
    changes: Tables,
    settings: Settings,
    names: Collection[str] = tuple(MARTS),
    reference_tables: Tables | None = None,
) -> DataFrame:
    """Propagate raw inserts and deletes of any age to the named marts. The caller must commit.

    Daily marts are recomputed for the affected subject-days. Other marts use their entry in
    ``INCREMENTAL_UPDATERS``, or are rebuilt from their upstream marts if they have none.

    Args:
        raw: The current raw tables.
        changes: The rows inserted into or deleted from each raw table.
        names: The marts to refresh, including all of their upstream marts.
        reference_tables: Provides ``subjects`` for the streak mart if ``raw`` does not.

    Returns:
        The subject-days that were recomputed.
    """

    def refresh_affected_days(data_type: DataType) -> DataFrame:
        day_keys = get_affected_days(raw, changes[data_type.table], data_type, settings)
        source_tables = {
            data_type.table: get_raw_rows_for_days(day_keys, raw, data_type, settings)
        }
        marts = Models(source_tables, settings).together(
            _get_dependent_daily_marts(data_type, names)
        )
        merge_tasks = [
            partial(warehouse.replace_keys, name, day_keys.inside(df), day_keys)
            for name, df in marts.items()
        ]
        run_in_parallel(warehouse.spark, merge_tasks)
        return day_keys.rows

    data_types = [
        data_type
        for data_type in DATA_TYPES
        if _get_dependent_daily_marts(data_type, names)
    ]
    affected_dfs = run_in_parallel(
        warehouse.spark,
        [partial(refresh_affected_days, data_type) for data_type in data_types],
    )

    def update_mart(name: str) -> None:
        day_dfs = [
            df
            for data_type, df in zip(data_types, affected_dfs)
            if name in with_dependants([data_type.table])
        ]
        INCREMENTAL_UPDATERS[name](warehouse, name, union_all(day_dfs), settings)

    derived_marts = [name for name in names if name not in DAILY_MARTS]
    incremental_marts = [
        name
        for name in derived_marts
        if name in INCREMENTAL_UPDATERS and name in warehouse
    ]
    run_in_parallel(
        warehouse.spark, [partial(update_mart, name) for name in incremental_marts]
    )
    full_refresh_marts = [
        name for name in derived_marts if name not in incremental_marts
    ]
    write_marts(warehouse, reference_tables or raw, settings, full_refresh_marts)
    return union_all(affected_dfs)


def sync_marts(
    warehouse: Warehouse,
    settings: Settings,
    subjects_df: DataFrame | None = None,
    names: Collection[str] = tuple(MARTS),
) -> DataFrame | None:
    """Sync the marts with the raw tables in the same warehouse. The caller must commit.

    Runs a full refresh on the first call, when the definitions change or when the run date moves
    back. Otherwise, processes only the changes recorded by ingestion and the days added to the
    history since the last sync.

    Args:
        subjects_df: Required only for the streak mart.

    Returns:
        The subject-days that were recomputed, or None after a full refresh.
    """
    source = ChainMap({"subjects": subjects_df}, warehouse)
    definitions = repr((list(names), replace(settings, run_date=date.min)))
    watermark = date.fromisoformat(warehouse.notes.get("marts_through", str(date.max)))

    def get_pending_changes(data_type: DataType) -> DataFrame:
        new_days = date_range(watermark, settings.yesterday)[1:]
        new_df = read_rows_covering_days(warehouse, data_type, new_days).filter(
            in_dates("activity_date", new_days)
        )
        return warehouse[changes_table_name(data_type)].unionByName(
            new_df.select(*change_columns(data_type))
        )

    if (
        warehouse.notes.get("mart_definitions") == definitions
        and watermark <= settings.yesterday
    ):
        changes = {
            data_type.table: get_pending_changes(data_type) for data_type in DATA_TYPES
        }
        recomputed_days_df = refresh_changed(
            warehouse, warehouse, changes, settings, names, source
        )
    else:
        write_marts(warehouse, source, settings, names)
        recomputed_days_df = None
    for data_type in DATA_TYPES:
        schema = (
            warehouse.read_days(data_type.table, [])
            .select(*change_columns(data_type))
            .schema
        )
        warehouse.clear(changes_table_name(data_type), schema)
    warehouse.notes.update(
        mart_definitions=definitions, marts_through=str(settings.yesterday)
    )
    return recomputed_days_df
