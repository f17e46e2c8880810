"""Input tables, read from ``<folder>/<name>.parquet`` with explicit schemas."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacemill.session import scratch_folder, tune_task_sizes
from pacemill.sources.files import Folder
from pacemill.sources.warehouse import DEFAULT_GRAIN, Grain, Warehouse

RAW_SCHEMA = "subject_id bigint, name string, raw string, loaded_at timestamp"
RAW_TABLES = ("raw_exercise", "raw_steps", "raw_zone_minutes")
JSON_TABLES = (*RAW_TABLES, "api_responses")
SCHEMAS = {
    **dict.fromkeys(RAW_TABLES, RAW_SCHEMA),
    "subjects": "subject_id bigint, time_zone string, enrolled_at timestamp",
    "ingest_runs": (
        "run_id bigint, subject_id bigint, started_at timestamp, data_type string, "
        "start_date date, end_date date, lookback_days int"
    ),
    "api_responses": (
        "response_id bigint, run_id bigint, data_type string, civil_day date, page_token string, "
        "attempt int, status_code int, retry_after string, body string"
    ),
    "scan_jobs": "job_id bigint, subject_id bigint, started_at timestamp, response string",
    "week_picks": "pick_id bigint, subject_id bigint, base_week date, compare_week date",
    "dag_models": "model_name string, kind string, file_path string",
    "dag_edges": "src string, dst string",
    "dag_changes": "change_id bigint, file_path string",
}
# Arrival timestamp column for each table that has one.
ARRIVAL_TIME_COLUMNS = {
    **dict.fromkeys(RAW_TABLES, "loaded_at"),
    "ingest_runs": "started_at",
}


class Tables(Protocol):
    """DataFrame lookup by name, implemented by inputs, warehouses, models and plain dicts."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Inputs:
    """Lazily loads the input tables in a directory.

    Loading a JSON table tunes the session's task sizes for it; see :func:`tune_task_sizes`.

    Args:
        grain: Partition granularity for date-partitioned tables built from these inputs.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: Grain = DEFAULT_GRAIN):
        self.spark = spark
        self.folder = folder
        self.grain = grain

    def __getitem__(self, name: str) -> DataFrame:
        if name in JSON_TABLES:
            tune_task_sizes(
                self.spark, Folder(self.spark, self.folder).size(f"{name}.parquet")
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, defaulting to a new one in shared scratch space."""
        return Warehouse(
            self.spark, root or scratch_folder(self.spark, "warehouse"), self.grain
        )


class ArrivalWindowView:
    """A view that filters raw tables and ingest runs to arrival times in ``[since, before)``."""

    def __init__(
        self,
        tables: Tables,
        *,
        since: datetime | None = None,
        before: datetime | None = None,
    ):
        self._tables = tables
        self._since = since
        self._before = before

    def __getitem__(self, name: str) -> DataFrame:
        df = self._tables[name]
        if name in ARRIVAL_TIME_COLUMNS and self._since:
            df = df.filter(col(ARRIVAL_TIME_COLUMNS[name]) >= self._since)
        if name in ARRIVAL_TIME_COLUMNS and self._before:
            df = df.filter(col(ARRIVAL_TIME_COLUMNS[name]) < self._before)
        return df
