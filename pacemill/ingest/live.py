"""Fetch from a live API in steps, committing each step's attempts to the response log.

Run state is derived entirely from the log, so a restarted job only requests unfinished work.
Failed runs are excluded from later steps. Runs in backoff are skipped until their retry time,
and the job only sleeps when no run is ready to fetch.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import DataType

from pacemill.ingest.pull import RESPONSE_LOG_TABLE, Pull, first_start
from pacemill.ingest.windows import fetch_windows
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.api import (
    RESPONSE_LOG_SCHEMA,
    RateLimit,
    Transport,
    fetch_responses,
)
from pacemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _get_next_windows(
    windows: DataFrame, attempts: DataFrame, windows_per_run: int
) -> DataFrame:
    """Return each active run's next windows, with their resume position and ``due`` time."""
    attempt_struct = struct("state", "page_token", "attempt", "retry_at")
    run_progress = (
        attempts.groupBy("run_id", "window_no")
        .agg(
            max_by(attempt_struct, struct("page_no", "attempt")).alias("last"),
            collect_set("page_token").alias("requested"),
        )
        .groupBy("run_id")
        .agg(max_by(struct("window_no", "last", "requested"), "window_no").alias("at"))
    )
    state = col("at.last.state")
    last_window = col("at.window_no")
    next_window = when(state == "waiting", last_window).otherwise(
        coalesce(last_window + 1, lit(1))
    )
    is_resumed = col("window_no") == last_window
    return (
        windows.join(run_progress, "run_id", "left")
        .filter(
            ~state.eqNullSafe("fail")
            & col("window_no").between(next_window, next_window + windows_per_run - 1)
        )
        .select(
            *windows.columns,
            when(is_resumed, col("at.last.page_token")).alias("page_token"),
            when(is_resumed, col("at.last.attempt") + 1).otherwise(1).alias("attempt"),
            when(is_resumed, col("at.requested")).otherwise(array()).alias("requested"),
            coalesce("at.last.retry_at", lit(0.0)).alias("due"),
        )
    )


class LiveFetch:
    """Resumable fetch of a set of runs, backed by the warehouse's response log."""

    def __init__(self, warehouse: Warehouse, runs: DataFrame, settings: Settings):
        self._warehouse = warehouse
        self._runs = runs
        self._settings = settings
        self._is_recent = col("started_on") >= first_start(runs)
        if RESPONSE_LOG_TABLE not in warehouse:
            warehouse.clear(
                RESPONSE_LOG_TABLE, DataType.fromDDL(RESPONSE_LOG_SCHEMA), "started_on"
            )

    @property
    def tries(self) -> DataFrame:
        """The response log, pruned to the partitions that may contain these runs' attempts."""
        return self._warehouse[RESPONSE_LOG_TABLE].filter(self._is_recent)

    def pull(self) -> Pull:
        """Return the data fetched so far. Unfinished runs are reported as failed."""
        return Pull.replayed(self._runs, self.tries, self._settings)

    def steps(self, transport: Transport, limit: RateLimit) -> Iterator[int]:
        """Fetch all pending windows, yielding each step number after the step is committed."""
        windows = fetch_windows(self._runs, self._settings)
        step_no = 0
        while True:
            next_windows = materialize(
                _get_next_windows(windows, self.tries, limit.windows_per_step)
            )
            earliest_due = next_windows.agg(F.min("due")).first()[0]
            now = limit.clock()
            if earliest_due is None:
                return
            if earliest_due > now + limit.longest_wait:
                log.warning(
                    "leaving runs that must wait %.0f s to a later call",
                    earliest_due - now,
                )
                return
            if earliest_due > now:
                limit.sleep(earliest_due - now)
            due_windows = next_windows.filter(
                col("due") <= max(earliest_due, limit.clock())
            )
            self._warehouse.append(
                RESPONSE_LOG_TABLE, fetch_responses(due_windows, transport, limit)
            )
            self._warehouse.commit()
            step_no += 1
            yield step_no

    def finish(self, transport: Transport, limit: RateLimit) -> Pull:
        """Run all :meth:`steps` and return the resulting pull."""
        for step_no in self.steps(transport, limit):
            log.info("fetched and logged step %d", step_no)
        return self.pull()
