"""Secondary indexes for partition pruning when reading raw rows by local date or session.

Raw tables are partitioned by civil date, which clock errors can shift arbitrarily far from the
local date. Ingest therefore maintains a narrow index per table, mapping each local date and each
session to every partition that has ever held its rows. Unindexed tables fall back to a full scan.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from pacemill.functions.dates import collect_distinct_dates, in_dates
from pacemill.operators.joins import BroadcastKeySet
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.payloads import EXERCISE, DataType, parse_fields
from pacemill.sources.warehouse import Warehouse

_VERSION_KEY = ("subject_id", "point_name", "activity_date")


def _index_table_name(kind: DataType) -> str:
    return f"{kind.table}_index"


def _is_indexed(tables: Tables, kind: DataType) -> bool:
    return isinstance(tables, Warehouse) and _index_table_name(kind) in tables


def update_index(warehouse: Warehouse, kind: DataType, new_rows: DataFrame) -> None:
    """Index newly stored rows, or the whole table if it has no index yet."""
    rows = new_rows if _is_indexed(warehouse, kind) else warehouse[kind.table]
    key_columns = _VERSION_KEY if kind is EXERCISE else ("activity_date",)
    warehouse.append(
        _index_table_name(kind), rows.select(*key_columns, "civil_date").distinct()
    )


def read_rows_covering_days(
    tables: Tables, kind: DataType, days: Collection[date]
) -> DataFrame:
    """Read a superset of the raw rows whose local date is in ``days``."""
    if not _is_indexed(tables, kind):
        return tables[kind.table]
    entries = tables[_index_table_name(kind)].filter(in_dates("activity_date", days))
    return tables.read_days(kind.table, collect_distinct_dates(entries, "civil_date"))


def get_session_dates(tables: Tables, settings: Settings) -> DataFrame:
    """Return the local date of every version of each session, possibly including deleted versions."""
    table_name = (
        _index_table_name(EXERCISE) if _is_indexed(tables, EXERCISE) else EXERCISE.table
    )
    return parse_fields(tables[table_name], EXERCISE, settings, *_VERSION_KEY).select(
        *_VERSION_KEY
    )


def read_session_versions(
    tables: Tables, sessions: BroadcastKeySet, settings: Settings
) -> DataFrame:
    """Read all raw rows for the given sessions."""
    if _is_indexed(tables, EXERCISE):
        entries = sessions.inside(tables[_index_table_name(EXERCISE)])
        return sessions.inside(
            tables.read_days(
                EXERCISE.table, collect_distinct_dates(entries, "civil_date")
            )
        )
    return sessions.inside(
        parse_fields(tables[EXERCISE.table], EXERCISE, settings, *_VERSION_KEY)
    )
