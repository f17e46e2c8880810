"""Raw tables, which store each data point's full JSON payload, partitioned by civil date.

In addition to the input columns, each row has the ``run_id`` and ``window_no`` that fetched it
and three fields extracted from its JSON. This avoids parsing JSON when replacing days or looking
up the source rows for a day in a mart.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
)

from pacemill.functions.dates import local_date
from pacemill.ingest.raw_index import update_index
from pacemill.operators.joins import union_all
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.batch_files import read_batch
from pacemill.sources.inputs import Tables
from pacemill.sources.payloads import (
    DATA_TYPES,
    EXERCISE,
    DataType,
    parse_fields,
    parse_common_fields,
)
from pacemill.sources.warehouse import Warehouse

INPUT_COLUMNS = ("subject_id", "name", "raw", "loaded_at")
INDEX_FIELDS = ("point_name", "civil_date", "activity_date")


def changes_table_name(kind: DataType) -> str:
    """Return the name of the change log of rows inserted or deleted since the last mart refresh."""
    return f"{kind.table}_changes"


def change_columns(kind: DataType) -> list[str]:
    """Return the change log columns. Sessions add ``point_name``, as their versions can span days."""
    return [
        "subject_id",
        "activity_date",
        *(["point_name"] if kind is EXERCISE else []),
    ]


def record_changes(warehouse: Warehouse, kind: DataType, rows: DataFrame) -> None:
    """Append inserted or deleted rows to the change log, if downstream marts track this table."""
    if changes_table_name(kind) in warehouse:
        warehouse.append(
            changes_table_name(kind), rows.select(*change_columns(kind)).distinct()
        )


def prepare_landed_rows(
    raw: DataFrame, kind: DataType, settings: Settings
) -> DataFrame:
    """Convert rows that landed outside an ingest run to the raw table schema."""
    null_run_columns = {
        "run_id": lit(None).cast("bigint"),
        "window_no": lit(None).cast("int"),
    }
    input_rows = raw.select(*INPUT_COLUMNS).withColumns(null_run_columns)
    return parse_fields(input_rows, kind, settings, *INDEX_FIELDS)


def prepare_fetched_rows(points: DataFrame, settings: Settings) -> DataFrame:
    """Convert a pull's data points to the raw table schema, plus a ``data_type`` column."""
    derived_columns = {
        "name": col("point_name"),
        "loaded_at": col("started_at"),
        "activity_date": local_date("start_time", settings.time_zone),
    }
    return (
        parse_common_fields(points, "point_name", "civil_date", "start_time")
        .withColumns(derived_columns)
        .select("data_type", *INPUT_COLUMNS, "run_id", "window_no", *INDEX_FIELDS)
    )


def append_raw(
    warehouse: Warehouse, kind: DataType, raw: DataFrame, settings: Settings
) -> DataFrame:
    """Append rows to a raw table, creating it if needed, and return them as stored."""
    new_rows = warehouse.append(
        kind.table, prepare_landed_rows(raw, kind, settings), "civil_date"
    )
    update_index(warehouse, kind, new_rows)
    record_changes(warehouse, kind, new_rows)
    return new_rows


def seed_raw_tables(warehouse: Warehouse, source: Tables, settings: Settings) -> None:
    """Copy raw rows newer than each table's ``loaded_at`` watermark from ``source``, in one commit.

    Existing tables that were not created by seeding are skipped.
    """
    watermarks = warehouse.notes.setdefault("seeded_through", {})

    def copy_new_rows(kind: DataType) -> bool:
        rows = source[kind.table]
        table_exists = kind.table in warehouse
        if table_exists and kind.table not in watermarks:
            return False
        if watermarks.get(kind.table) is not None:
            rows = rows.filter(
                col("loaded_at") > timestamp_micros(lit(watermarks[kind.table]))
            )
        new_watermark = rows.agg(unix_micros(F.max("loaded_at"))).first()[0]
        if table_exists and new_watermark is None:
            return False
        append_raw(warehouse, kind, rows, settings)
        watermarks[kind.table] = new_watermark
        return True

    if any(
        run_in_parallel(
            warehouse.spark, [partial(copy_new_rows, kind) for kind in DATA_TYPES]
        )
    ):
        warehouse.commit()


def load_files(
    warehouse: Warehouse, batch_paths: Mapping[DataType, str], settings: Settings
) -> None:
    """Atomically append one batch of newline-delimited JSON per data type.

    No rows are deduplicated or dropped, and existing rows are not rewritten.
    """
    spark = warehouse.spark
    run_in_parallel(
        spark,
        [
            partial(append_raw, warehouse, kind, read_batch(spark, path), settings)
            for kind, path in batch_paths.items()
        ],
    )
    warehouse.commit()


def union_raw_tables(tables: Tables, settings: Settings, *fields: str) -> DataFrame:
    """Union the three raw tables, adding ``data_type`` and the requested fields."""
    return union_all(
        kind.tagged(parse_fields(tables[kind.table], kind, settings, *fields))
        for kind in DATA_TYPES
    )


def summarize_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Summarize the raw tables by data type and subject, for reconciliation against the source."""
    stored_kinds = [kind for kind in DATA_TYPES if kind.table in warehouse]
    return (
        union_all(kind.tagged(warehouse[kind.table]) for kind in stored_kinds)
        .groupBy("data_type", "subject_id")
        .agg(
            count("*").alias("stored_rows"),
            count("name").alias("named_rows"),
            count_if(col("civil_date").isNull()).alias("undated_rows"),
            F.sum(octet_length("raw")).alias("raw_bytes"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
