"""Executor-side client for the paginated data point API.

Fetching only logs the API responses, one row per attempt. The log is persisted before any
downstream processing, so re-evaluating a plan never calls the API again.
"""

import json
import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from pacemill.functions.dates import local_date

# API retry policy: maximum attempts per page and retry delays by status code.
MAX_ATTEMPTS = 5
FORBIDDEN = 403
THROTTLED = 429
THROTTLED_WAIT_SECONDS = 60
SERVER_ERRORS = (500, 502, 503, 504)
SERVER_ERROR_BACKOFF_SECONDS = (5, 10, 20, 40, 80)

_ATTEMPT_SCHEMA = (
    "started_on date, run_id bigint, window_no int, data_type string, civil_day date, "
    "page_token string, attempt int, page_no int, status_code int, retry_after string, "
    "body string, error string, state string, retry_at double"
)
RESPONSE_LOG_SCHEMA = f"response_id bigint, {_ATTEMPT_SCHEMA}"
ATTEMPTS_PER_BATCH = 256


class PageRequest(NamedTuple):
    """A request for one page of a subject's points on one day. Longer ranges overload the API."""

    subject_id: int
    data_type: str
    civil_day: date
    page_token: str | None = None
    attempt: int = 1
    run_id: int | None = None

    @property
    def target(self) -> str:
        """The URL path and query. The data type is hyphenated in the path but not the filter."""
        start_field = f"{self.data_type}.interval.civil_start_time"
        next_day = self.civil_day + timedelta(1)
        day_filter = f'{start_field} >= "{self.civil_day}T00:00:00" AND {start_field} < "{next_day}T00:00:00"'
        page_params = {"pageToken": self.page_token} if self.page_token else {}
        query = urlencode({"filter": day_filter, **page_params})
        return f"{self.data_type.replace('_', '-')}/dataPoints?{query}"


class ApiResponse(NamedTuple):
    """An HTTP response. ``status_code`` is None if no response was received."""

    status_code: int | None
    retry_after: str | None = None
    body: str | None = None


Transport = Callable[[PageRequest], ApiResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to ``base_url`` using the subject's bearer token from ``token_for``."""

    base_url: str
    token_for: Callable[[int], str]
    timeout_seconds: float = 30

    def __call__(self, request: PageRequest) -> ApiResponse:
        http_request = Request(f"{self.base_url}/{request.target}")
        token = self.token_for(request.subject_id)
        http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            response = urlopen(http_request, timeout=self.timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
            return ApiResponse(
                response.status, response.headers.get("Retry-After"), body
            )


@dataclass(frozen=True)
class RateLimit:
    """Job-wide rate limit and backoff settings.

    Attributes:
        requests_per_second: Total request rate, split evenly across ``connections`` tasks.
        backs_off: Whether to wait before retrying. Not needed when replaying a recording.
        longest_wait: Maximum retry delay in seconds. Longer delays defer the run to a later job.
        windows_per_step, seconds_per_step: A step ends when each run has fetched this many
            windows, or at this time limit. An interruption or lost task repeats at most one step.
    """

    requests_per_second: float = 50
    connections: int = 8
    backs_off: bool = True
    longest_wait: float = 3600
    windows_per_step: int = 256
    seconds_per_step: float = 300
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time


class RequestAttempt(NamedTuple):
    """A single request attempt and its result.

    Attributes:
        error: Name of the exception type, if the transport raised one.
        state: ``paging`` if the window continues immediately, ``waiting`` if it resumes at
            ``retry_at``, or a terminal state: ``load``, ``skip`` or ``fail``.
    """

    page_token: str | None
    attempt: int
    page_no: int
    status_code: int | None
    retry_after: str | None
    body: str | None
    error: str | None
    state: str = "paging"
    retry_at: float | None = None


class RateLimitedConnection:
    """Throttles one task to its share of the rate limit. Never blocks for retry backoff."""

    def __init__(self, transport: Transport, limit: RateLimit):
        self._transport, self._limit = transport, limit
        self._ready_at = limit.clock()

    def read_day(
        self,
        request: PageRequest,
        skippable: bool = False,
        requested: Iterable[str] = (),
    ) -> Iterator[RequestAttempt]:
        """Paginate from ``request``, yielding attempts until the window ends or must back off.

        Args:
            requested: Previously requested page tokens. A repeated token fails the window.
        """
        seen_tokens = {None, *requested, request.page_token}
        while True:
            response, error = self._send(request)
            result = RequestAttempt(
                request.page_token, request.attempt, len(seen_tokens), *response, error
            )
            delay = _get_retry_delay(response, request.attempt)
            is_valid, next_token = _parse_next_page_token(response)
            if delay is not None and request.attempt < MAX_ATTEMPTS:
                if delay > 0 and self._limit.backs_off:
                    yield result._replace(
                        state="waiting", retry_at=self._limit.clock() + delay
                    )
                    return
                request = request._replace(attempt=request.attempt + 1)
            elif next_token not in seen_tokens:
                seen_tokens.add(next_token)
                request = request._replace(page_token=next_token, attempt=1)
            else:
                error_state = (
                    "skip"
                    if skippable and response.status_code == FORBIDDEN
                    else "fail"
                )
                yield result._replace(
                    state="load" if is_valid and next_token is None else error_state
                )
                return
            yield result

    def _send(self, request: PageRequest) -> tuple[ApiResponse, str | None]:
        limit = self._limit
        if (delay := self._ready_at - limit.clock()) > 0:
            limit.sleep(delay)
        self._ready_at = limit.clock() + limit.connections / limit.requests_per_second
        try:
            return self._transport(request), None
        except Exception as error:
            # Catch all errors, such as a missing token, so that only this subject's run fails.
            return ApiResponse(None), type(error).__name__


def _get_retry_delay(response: ApiResponse, attempt: int) -> int | None:
    if response.status_code in SERVER_ERRORS:
        return SERVER_ERROR_BACKOFF_SECONDS[attempt - 1]
    if response.status_code == THROTTLED:
        is_seconds = re.fullmatch("-?[0-9]{1,18}", response.retry_after or "")
        return int(response.retry_after) if is_seconds else THROTTLED_WAIT_SECONDS
    return None


def _parse_next_page_token(response: ApiResponse) -> tuple[bool, str | None]:
    """Return whether the response is a valid page, and the next page token if there is one."""
    if response.status_code not in range(200, 300):
        return False, None
    try:
        # ``parse_constant=int`` rejects NaN and +/-Infinity, which are not valid JSON.
        page = json.loads(response.body or "", parse_int=str, parse_constant=int)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(page, dict):
        return False, None
    token = page.get("nextPageToken")
    return True, token if token and isinstance(token, str) else None


def fetch_responses(
    windows: DataFrame, transport: Transport, limit: RateLimit
) -> DataFrame:
    """Run one fetch step and return its attempts, using a superset of the ``api_responses`` schema.

    Each task processes its runs in order, skipping to the next when one fails or must back off.
    Every action on the result calls the API, so write it once and read back the output.

    Args:
        windows: Windows to fetch, including the ``page_token`` and ``attempt`` to resume from
            and the page tokens already ``requested``.
    """

    def iter_attempts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        connection = RateLimitedConnection(transport, limit)
        halted_run_id = None
        deadline = limit.clock() + limit.seconds_per_step
        for window in (
            row for batch in batches for row in batch.itertuples(index=False)
        ):
            if window.run_id == halted_run_id:
                continue
            request = PageRequest(
                *(getattr(window, name) for name in PageRequest._fields)
            )
            for result in connection.read_day(
                request, window.skippable, window.requested
            ):
                window_key = window.started_on, window.run_id, window.window_no
                yield *window_key, request.data_type, request.civil_day, *result
                if result.state in ("waiting", "fail"):
                    halted_run_id = window.run_id
            if limit.clock() > deadline:
                return

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        attempts = iter_attempts(batches)
        while rows := list(islice(attempts, ATTEMPTS_PER_BATCH)):
            yield pd.DataFrame(rows, dtype=object)

    return (
        windows.withColumn("started_on", local_date("started_at", "UTC"))
        .drop("started_at")
        .repartition(limit.connections, "run_id")
        .sortWithinPartitions("run_id", "window_no")
        .mapInPandas(fetch_partition, _ATTEMPT_SCHEMA)
        .select(
            xxhash64("run_id", "window_no", "page_no", "attempt").alias("response_id"),
            "*",
        )
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
