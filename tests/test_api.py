"""Test API client pagination, retries and rate limiting with mock responses."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from pacemill.sources import api
from pacemill.sources.api import (
    RateLimitedConnection,
    HttpTransport,
    PageRequest,
    RateLimit,
    ApiResponse,
)
from tests.made_up import day

FIRST_PAGE = PageRequest(1, "active_zone_minutes", day("04-30"))


def page(next_token=None) -> ApiResponse:
    return ApiResponse(200, None, json.dumps({"nextPageToken": next_token}))


def simulate_fetch(*responses, requests_per_second=1000.0) -> list[tuple]:
    """Simulate fetching one day and return (page token, elapsed seconds) for each request."""
    response_iter = iter(responses)
    now = [0.0]
    request_log = []

    def transport(request: PageRequest) -> ApiResponse:
        request_log.append((request.page_token, int(now[0])))
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response

    def sleep(seconds: float) -> None:
        now[0] += seconds

    rate_limit = RateLimit(
        requests_per_second, connections=4, sleep=sleep, clock=lambda: now[0]
    )
    connection = RateLimitedConnection(transport, rate_limit)
    attempts = list(connection.read_day(FIRST_PAGE))
    while (last_attempt := attempts[-1]).state == "waiting":
        now[0] = last_attempt.retry_at
        retry_request = FIRST_PAGE._replace(
            page_token=last_attempt.page_token, attempt=last_attempt.attempt + 1
        )
        attempts += connection.read_day(
            retry_request, requested=[attempt.page_token for attempt in attempts]
        )
    assert len(attempts) == len(request_log)
    return request_log


def test_pagination_stops_on_empty_token():
    assert simulate_fetch(page("b"), page("c"), page("")) == [
        (None, 0),
        ("b", 0),
        ("c", 0),
    ]


def test_pagination_stops_on_repeated_token():
    assert simulate_fetch(page("b"), page("c"), page("b")) == [
        (None, 0),
        ("b", 0),
        ("c", 0),
    ]


def test_server_errors_retry_with_backoff_up_to_five_attempts():
    assert [elapsed for _, elapsed in simulate_fetch(*[ApiResponse(503)] * 6)] == [
        0,
        5,
        15,
        35,
        75,
    ]


def test_throttling_uses_retry_after_or_defaults_to_one_minute():
    assert [
        elapsed
        for _, elapsed in simulate_fetch(
            ApiResponse(429, "7"), ApiResponse(429, "soon"), page()
        )
    ] == [0, 7, 67]


@pytest.mark.parametrize(
    "last",
    [
        ApiResponse(403),
        ApiResponse(200, None, "<html>"),
        TimeoutError(),
        KeyError("no token"),
    ],
)
def test_non_retryable_failures_stop_the_fetch(last):
    assert simulate_fetch(page("b"), last) == [(None, 0), ("b", 0)]


def test_rate_limit_is_split_across_connections():
    request_log = simulate_fetch(page("b"), page("c"), page(), requests_per_second=2)
    assert [elapsed for _, elapsed in request_log] == [0, 2, 4]


def test_http_transport_filters_by_day_and_converts_http_errors_to_responses(
    monkeypatch,
):
    sent_requests = []

    def mock_urlopen(request, timeout):
        sent_requests.append(request)
        raise HTTPError(
            request.full_url, 429, "", {"Retry-After": "3"}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(api, "urlopen", mock_urlopen)
    # The URL and access token are dummy values.
    transport = HttpTransport(
        "https://api.invalid/types", lambda subject: f"token-{subject}"
    )
    assert transport(FIRST_PAGE._replace(page_token="a&b")) == ApiResponse(
        429, "3", "slow down"
    )

    url = urlsplit(sent_requests[0].full_url)
    start_field = "active_zone_minutes.interval.civil_start_time"
    assert url.path == "/types/active-zone-minutes/dataPoints"
    assert parse_qs(url.query) == {
        "filter": [
            f'{start_field} >= "2026-04-30T00:00:00" AND {start_field} < "2026-05-01T00:00:00"'
        ],
        "pageToken": ["a&b"],
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer token-1"
