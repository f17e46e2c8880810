"""Entry points for ingest jobs."""

from datetime import date, datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame

from pacemill.functions.dates import collect_distinct_dates, in_dates
from pacemill.ingest.live import LiveFetch
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import seed_raw_tables
from pacemill.ingest.replace import apply_pull, get_pending_windows
from pacemill.ingest.windows import ALL_TYPES, plan_runs
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.api import RateLimit, Transport
from pacemill.sources.inputs import Tables
from pacemill.sources.warehouse import Warehouse


def ingest(warehouse: Warehouse, pull: Pull, seed: Tables | None = None) -> None:
    """Idempotently overwrite the days fetched by a pull in a single commit.

    Deletes, inserts and skipped days are logged and recorded in the ``ingest_log`` table.

    Args:
        seed: Raw tables whose new rows are loaded first; see :func:`seed_raw_tables`.
    """
    if seed is not None:
        load_seed = partial(seed_raw_tables, warehouse, seed, pull.settings)
        run_in_parallel(warehouse.spark, [load_seed, lambda: pull.outcomes])
    if apply_pull(warehouse, pull):
        warehouse.commit()


def backfill(
    warehouse: Warehouse,
    pull: Pull,
    days_per_step: int = 31,
    max_steps: int | None = None,
) -> int:
    """Like :func:`ingest`, but commit in batches of ``days_per_step`` civil days, oldest first.

    A backfill that is interrupted or reaches ``max_steps`` resumes from the window log on
    restart. A batch interrupted between its deletes and appends is never committed, so its days
    remain intact and are reprocessed.

    Returns the number of civil days still pending.
    """
    pending_days = sorted(
        collect_distinct_dates(get_pending_windows(warehouse, pull), "civil_day")
    )
    batches = [
        pending_days[i : i + days_per_step]
        for i in range(0, len(pending_days), days_per_step)
    ]
    remaining = len(pending_days)
    # Run one empty batch if no days are pending, so the raw tables are still created.
    for batch in islice(batches or [[]], max_steps):
        if apply_pull(warehouse, pull, in_dates("civil_day", batch)):
            warehouse.commit()
        remaining -= len(batch)
    return remaining


def ingest_live(
    warehouse: Warehouse,
    runs: DataFrame,
    transport: Transport,
    settings: Settings,
    limit: RateLimit = RateLimit(),
    max_steps: int | None = None,
) -> Pull:
    """Execute ``runs`` through a transport, overwriting days incrementally as they are fetched.

    Responses are committed after every step, so a job that is interrupted or reaches
    ``max_steps`` neither loses nor refetches completed days. Overwriting a day rewrites its
    partition for all subjects, so the raw tables are only updated after steps 1, 2, 4, 8 and so
    on, and at the end.
    """
    fetcher = LiveFetch(warehouse, runs, settings)
    applied_pull = None
    for step_no in islice(fetcher.steps(transport, limit), max_steps):
        applied_pull = None
        if step_no.bit_count() == 1:
            ingest(warehouse, applied_pull := fetcher.pull())
    if applied_pull is None:
        ingest(warehouse, applied_pull := fetcher.pull())
    return applied_pull


def pull_days(
    warehouse: Warehouse,
    subjects: DataFrame,
    transport: Transport,
    settings: Settings,
    started_at: datetime,
    *,
    data_type: str = ALL_TYPES,
    start: date | None = None,
    end: date | None = None,
    lookback_days: int | None = None,
    limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch days from the API for all ``subjects``, overwrite them, and return each run's status.

    Defaults to the lookback period before ``started_at``. Calling again with the same arguments
    resumes an interrupted pull; a later ``started_at`` starts a new one.

    Raises:
        ValueError: If the data type is unknown or the lookback is less than one day. Raised
            before any request is sent.
    """
    runs = plan_runs(subjects, started_at, data_type, start, end, lookback_days)
    return ingest_live(warehouse, runs, transport, settings, limit).run_status()
