"""Read landing folders as streams and apply each micro-batch to a warehouse exactly once.

Points arrive weeks late and devices report wrong years, so an event-time watermark would drop
valid data, and a state store without one would grow unbounded. The streams keep their state in
date-partitioned tables instead, and each batch reads only the affected dates.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacemill.functions.dates import date_range
from pacemill.settings import Settings
from pacemill.sources.inputs import SCHEMAS
from pacemill.sources.payloads import DataType
from pacemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """Streaming source options for Parquet files that land in ``<folder>/<table>/...``.

    Attributes:
        files_per_batch: Maximum number of files per table in a micro-batch.
        every: Trigger interval, such as ``"5 minutes"``. If unset, the stream processes all
            available files and then stops.
        today: Returns the run date for each batch, for streams that run past midnight.
    """

    folder: str
    files_per_batch: int = 1000
    every: str | None = None
    today: Callable[[], date] | None = None

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return (
            spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(f"{self.folder}/{name}", recursiveFileLookup=True)
        )

    def raw_tables(
        self, spark: SparkSession, data_types: Iterable[DataType]
    ) -> dict[str, DataFrame]:
        return {
            data_type.table: self.table(spark, data_type.table)
            for data_type in data_types
        }

    @property
    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


@dataclass(frozen=True)
class MicroBatch:
    """The rows and settings of a single micro-batch.

    Attributes:
        new_days: Dates that entered the history range since the previous batch. Rows that
            arrived before those days ended are already stored and are included from now on.
    """

    rows: DataFrame
    settings: Settings
    new_days: Sequence[date] = ()


def start_stream(
    name: str,
    source_df: DataFrame,
    process_batch: Callable[[Warehouse, MicroBatch], None],
    feed: Feed,
    warehouse: Warehouse,
    settings: Settings,
) -> StreamingQuery:
    """Call ``process_batch`` per micro-batch and commit its writes atomically with the batch ID.

    Spark replays a batch if it stopped before checkpointing it. If the writes were committed, the
    stored batch ID causes the replay to be skipped; otherwise they were never visible.
    The checkpoint is stored in the warehouse so that the two cannot be separated.
    """
    progress_key = f"stream:{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch_settings = (
            replace(settings, run_date=feed.today()) if feed.today else settings
        )
        current_warehouse = warehouse.reopen()
        progress = current_warehouse.notes.get(
            progress_key, {"batch": -1, "through": str(batch_settings.yesterday)}
        )
        if batch_id <= progress["batch"]:
            return
        new_days = date_range(
            date.fromisoformat(progress["through"]) + timedelta(1),
            batch_settings.yesterday,
        )
        process_batch(current_warehouse, MicroBatch(batch_df, batch_settings, new_days))
        current_warehouse.compact()
        current_warehouse.notes[progress_key] = {
            "batch": batch_id,
            "through": str(batch_settings.yesterday),
        }
        current_warehouse.commit()

    return (
        source_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**feed.trigger)
        .start()
    )
