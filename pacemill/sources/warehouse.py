"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place is not atomic across tables, leaves stale partitions for dates that
no longer have rows, and loses data if a job fails midway. Instead, every write goes to a new
directory, and a small versioned manifest lists the directories that make up each table::

    <root>/steps_daily/write=<id>/activity_date=2026-11-06/part-....parquet
    <root>/_versions/0000000007.json

Only one writer per warehouse is supported at a time. Files are immutable and never deleted, so
an existing DataFrame keeps reading the snapshot it was created from.
"""

import json
import uuid
from calendar import monthrange
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from pacemill.functions.dates import date_range, month_of, in_dates
from pacemill.operators.joins import BroadcastKeySet
from pacemill.sources.files import Folder

Grain = Literal["day", "month"]
DEFAULT_GRAIN: Grain = "day"

# Cap the file size, because a single task reads each row group and JSON parsing is slow.
ROWS_PER_FILE = 5_000_000

# With zstd, raw JSON takes about half the space it does with Snappy.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# The partition value Spark writes for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Table:
    schema: dict
    date_column: str | None
    grain: Grain
    folders: list[str]

    @property
    def partition_column(self) -> str:
        return self.date_column if self.grain == "day" else f"{self.date_column}_month"

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.grain == "day":
            return df
        return df.withColumn(self.partition_column, month_of(self.date_column))

    def folders_of(self, days: Collection[date | None]) -> list[str]:
        start_dates = {
            day.replace(day=1) if day and self.grain == "month" else day for day in days
        }
        partition_values = {str(start or NULL_PARTITION) for start in start_dates}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def days_of(self, folders: Collection[str]) -> list[date | None]:
        days = []
        for value in sorted({folder.rpartition("=")[2] for folder in folders}):
            start = None if value == NULL_PARTITION else date.fromisoformat(value)
            if start and self.grain == "month":
                days += date_range(
                    start, start.replace(day=monthrange(start.year, start.month)[1])
                )
            else:
                days.append(start)
        return days

    def without(self, folders: list[str]) -> "_Table":
        dropped = set(folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in dropped]
        )


class Warehouse:
    """The latest snapshot of the tables under ``root``, plus this instance's own writes.

    Writes become visible to other readers only after :meth:`commit`. A job that fails before
    committing has no visible effect and is safe to retry.

    Args:
        grain: Partition granularity for new date-partitioned tables. Individual days can be
            replaced at either grain; ``month`` avoids many tiny files in a small warehouse.
        at: An earlier version to read (time travel). Version 0 is empty.

    Attributes:
        notes: Small JSON metadata values committed with the tables, such as stream progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain = DEFAULT_GRAIN,
        at: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.grain = grain
        self._versions = Folder(spark, f"{root}/_versions")
        manifest_name = self._versions.last_name(
            "*.json" if at is None else f"{at:010d}.json"
        )
        manifest = (
            json.loads(self._versions.read_text(manifest_name)) if manifest_name else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self._opened: dict[str, tuple[_Table, DataFrame]] = {}

    def reopen(self, at: int | None = None) -> "Warehouse":
        """Open a new instance at the latest committed version, or at version ``at``."""
        return Warehouse(self.spark, self.root, self.grain, at)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        table, df = self._opened.get(name, (None, None))
        if table is not self._tables[name]:
            table = self._tables[name]
            df = self._scan(name, table.folders)
            self._opened[name] = table, df
        return df

    def read_days(self, name: str, days: Collection[date | None]) -> DataFrame:
        """Read ``days`` from a date-partitioned table without listing other partitions."""
        table = self._tables[name]
        return self._scan(name, table.folders_of(days)).filter(
            in_dates(table.date_column, days)
        )

    def changed_days(self, name: str, baseline: "Warehouse") -> list[date | None]:
        """Return the dates covered by partitions written or dropped since ``baseline``."""
        table = self._tables[name]
        baseline_folders = baseline._tables[name].folders if name in baseline else []
        return table.days_of(set(table.folders) ^ set(baseline_folders))

    def write(self, name: str, df: DataFrame, date_column: str | None = None) -> None:
        """Create or overwrite a table, partitioning it by ``date_column`` if given."""
        self._add(name, _Table(df.schema.jsonValue(), date_column, self.grain, []), df)

    def clear(
        self, name: str, schema: StructType, date_column: str | None = None
    ) -> None:
        """Create or replace ``name`` as an empty table."""
        self._tables[name] = _Table(schema.jsonValue(), date_column, self.grain, [])

    def append(
        self, name: str, df: DataFrame, date_column: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them read back from storage."""
        existing_folders = self._tables[name].folders if name in self else []
        if name in self:
            self._add(name, self._tables[name], df)
        else:
            self.write(name, df, date_column)
        return self._scan(name, self._tables[name].folders[len(existing_folders) :])

    def merge(
        self,
        name: str,
        df: DataFrame,
        date_column: str,
        days: Collection[date | None],
        filter_existing: Callable[[DataFrame], DataFrame],
        regroup: bool = True,
    ) -> None:
        """Replace a subset of the stored rows on ``days`` with ``df``, creating the table if needed.

        Only partitions covering ``days`` are rewritten. ``filter_existing`` receives their rows
        and returns the ones to retain. Partitions left empty are dropped.

        Args:
            regroup: Whether to shuffle retained rows into the same files as the new rows.
                If false, they are rewritten without a shuffle, which suits wide rows.
        """
        if name not in self:
            self.write(name, df, date_column)
            return
        table = self._tables[name]
        affected_folders = table.folders_of(days)
        retained_df = filter_existing(self._scan(name, affected_folders))
        if regroup:
            self._add(
                name, table.without(affected_folders), retained_df.unionByName(df)
            )
        else:
            self._add(name, table.without(affected_folders), df, grouped=retained_df)

    def replace_dates(
        self, name: str, df: DataFrame, date_column: str, days: Collection[date]
    ) -> None:
        """Overwrite ``days`` with the matching rows of ``df``, leaving other dates unchanged."""
        table = self._tables.get(name)
        is_target = in_dates(date_column, days)
        if table and table.partition_column == date_column:
            # Daily partitions are replaced entirely, so there is no need to read them.
            self._add(name, table.without(table.folders_of(days)), df.filter(is_target))
            return
        is_retained = ~coalesce(is_target, lit(False))
        self.merge(
            name,
            df.filter(is_target),
            date_column,
            days,
            lambda old_df: old_df.filter(is_retained),
        )

    def replace_keys(self, name: str, df: DataFrame, keys: BroadcastKeySet) -> None:
        """Replace the rows matching dated ``keys`` with ``df``, deleting keys absent from it."""
        if keys or name not in self:
            self.merge(name, df, keys.date_column, keys.days, keys.outside)

    def compact(self, most_pieces: int = 64) -> None:
        """Compact each partition that appends have split into more than ``most_pieces`` folders."""
        for name, table in list(self._tables.items()):
            partitions = [folder.partition("/")[2] for folder in table.folders]
            folder_counts = Counter(partitions)
            fragments = [
                f
                for f, part in zip(table.folders, partitions)
                if folder_counts[part] > most_pieces
            ]
            if fragments:
                self._add(name, table.without(fragments), self._scan(name, fragments))

    def commit(self) -> None:
        """Atomically publish all pending writes to new readers."""
        version = self.version + 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"version": version, "notes": self.notes, "tables": tables}
        self._versions.create_text(f"{version:010d}.json", json.dumps(manifest))
        self.version = version

    def paths(self) -> dict[str, list[str]]:
        """Return each table's Parquet directories, for external readers and retention jobs."""
        return {
            name: [f"{self.root}/{name}/{folder}" for folder in table.folders]
            for name, table in self._tables.items()
        }

    def _add(
        self, name: str, table: _Table, df: DataFrame, grouped: DataFrame | None = None
    ) -> None:
        """Write ``df`` to a new directory and register ``table`` with that directory added.

        Args:
            grouped: Additional rows for a date-partitioned table, already clustered by date.
        """
        schema = StructType.fromJson(table.schema)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} is {schema.simpleString()}, got {df.schema.simpleString()}"
            )
        write_dir = f"write=w{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{write_dir}"
        if table.date_column is None:
            df.write.options(**PARQUET_OPTIONS).parquet(path)
            new_folders = [write_dir]
        else:
            column = table.partition_column
            # Rebalancing coalesces small partitions and splits skewed ones across tasks.
            df = table.with_partition(df).hint("rebalance", column)
            if grouped is not None:
                df = df.unionByName(table.with_partition(grouped))
            writer = df.write.options(**PARQUET_OPTIONS).partitionBy(column)
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
            new_folders = [
                f"{write_dir}/{part}"
                for part in Folder(self.spark, path).names(f"{column}=*")
            ]
        self._tables[name] = replace(table, folders=table.folders + new_folders)

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            *schema.names
        )
