"""Streaming ingestion: each incoming run overwrites its days and refreshes the marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pacemill.ingest.pull import Pull
from pacemill.ingest.replace import apply_pull
from pacemill.marts.catalog import DAILY_MARTS
from pacemill.plans.refresh import sync_marts
from pacemill.settings import Settings
from pacemill.sources.warehouse import Warehouse
from pacemill.streaming.runner import Feed, MicroBatch, start_stream

STREAM_REFRESHED_MARTS = (*DAILY_MARTS, "strength_weekly", "acwr_daily")


def stream_runs(
    feed: Feed,
    warehouse: Warehouse,
    settings: Settings,
    fetch: Callable[[DataFrame], Pull],
) -> StreamingQuery:
    """Apply each batch of ``ingest_runs`` to the raw tables and marts in a single commit.

    Unlike the point streams, this stream also handles corrections and deletions. A late-arriving
    older run never overwrites a day written by a newer run.

    Args:
        fetch: Fetches the API responses for a batch of runs, using :meth:`Pull.replayed` or
            :class:`LiveFetch`. The latter needs a separate warehouse for its log.
    """

    def process_batch(current_warehouse: Warehouse, batch: MicroBatch) -> None:
        apply_pull(current_warehouse, fetch(batch.rows))
        sync_marts(current_warehouse, batch.settings, names=STREAM_REFRESHED_MARTS)

    source_df = feed.table(warehouse.spark, "ingest_runs")
    return start_stream(
        "ingest_runs", source_df, process_batch, feed, warehouse, settings
    )
