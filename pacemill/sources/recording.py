"""A transport that replays recorded responses to simulate a live API pull offline."""

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pacemill.session import scratch_folder
from pacemill.sources.api import PageRequest, ApiResponse, Transport

ROW_GROUP_BYTES = 1 << 20


class Unrecorded(LookupError):
    """Raised when a request has no recorded response."""


def _row_groups(path: str) -> list[tuple[int, int, ds.Fragment]]:
    """Return each row group's min run ID, max run ID and lazy fragment, sorted by run ID."""
    groups = []
    for file in ds.dataset(path).get_fragments():
        footer = file.metadata
        column_index = footer.schema.names.index("run_id")
        for group_id in range(footer.num_row_groups):
            stats = footer.row_group(group_id).column(column_index).statistics
            groups.append((stats.min, stats.max, file.subset(row_group_ids=[group_id])))
    return sorted(groups, key=itemgetter(0, 1))


class _RecordingReader:
    """Looks up responses one run at a time in Parquet files sorted by ``run_id``.

    Each task requests its runs in ascending order, so caching the current row group ensures that
    each group is decoded at most once, regardless of how many runs it contains.
    """

    def __init__(self, path: str):
        self._path, self._groups = path, None
        self._held = None
        self._held_rows = None
        self._held_runs = []
        self._run_id, self._tries = None, {}

    def __call__(self, request: PageRequest) -> ApiResponse:
        if request.run_id != self._run_id:
            self._run_id, self._tries = request.run_id, self._read(request.run_id)
        attempts = self._tries[request.data_type, request.civil_day, request.page_token]
        if request.attempt > len(attempts):
            raise Unrecorded(request)
        response = attempts[sorted(attempts)[request.attempt - 1]]
        if response.status_code is None:
            raise ConnectionError("no answer came")
        return response

    def _read(self, run_id: int) -> dict[tuple, dict[tuple, ApiResponse]]:
        attempts = defaultdict(dict)
        for row in self._rows_of(run_id):
            page_key = row["data_type"], row["civil_day"], row["page_token"]
            attempts[page_key][row["attempt"], row["response_id"]] = ApiResponse(
                *map(row.get, ApiResponse._fields)
            )
        return attempts

    def _rows_of(self, run_id: int) -> Iterator[dict]:
        if self._groups is None:
            self._groups = _row_groups(self._path)
        group_start = bisect_left(self._groups, run_id, key=itemgetter(1))
        group_end = bisect_right(self._groups, run_id, key=itemgetter(0))
        for _, _, group in self._groups[group_start:group_end]:
            if group is not self._held:
                self._held_rows = group.to_table(use_threads=False)
                self._held, self._held_runs = (
                    group,
                    self._held_rows["run_id"].to_numpy(),
                )
            start, end = (
                self._held_runs.searchsorted(run_id, side) for side in ("left", "right")
            )
            yield from self._held_rows.slice(start, end - start).to_pylist()


def create_replay_transport(responses: DataFrame) -> Transport:
    """Create a transport that replays ``api_responses`` in order from a shared scratch copy."""
    path = scratch_folder(responses.sparkSession, "recording")
    sorted_df = responses.dropna(subset="run_id").orderBy("run_id", "response_id")
    sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return _RecordingReader(path)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
