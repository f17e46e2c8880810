"""Tests that each recorded API run replays in full, at a cost independent of other runs."""

from hashlib import shake_128
from unittest.mock import Mock

from pacemill.ingest.queries import live_api_pull
from pacemill.sources import recording
from pacemill.sources.api import PageRequest
from tests.comparing import assert_rows
from tests.made_up import day, response, make_ingest_run


def filler(number: int) -> str:
    """Return deterministic synthetic text that compresses poorly."""
    return shake_128(str(number).encode()).hexdigest(200)


def test_each_row_group_is_decoded_once_for_all_its_runs(given, monkeypatch):
    groups = []
    original_row_groups = recording._row_groups

    def spy_on_row_groups(path):
        groups.extend(
            (first, last, Mock(wraps=fragment))
            for first, last, fragment in original_row_groups(path)
        )
        return groups

    monkeypatch.setattr(recording, "ROW_GROUP_BYTES", 16 << 10)
    monkeypatch.setattr(recording, "_row_groups", spy_on_row_groups)
    attempts = [(n // 7, n % 7 + 1, filler(n)) for n in range(1400)]
    rows = [
        response(run_id, day("11-06"), attempt=n, body=body)
        for run_id, n, body in attempts
    ]
    transport = recording.create_replay_transport(
        given(api_responses=rows[::-1])["api_responses"]
    )
    for run_id, attempt, body in attempts:
        assert (
            transport(PageRequest(1, "steps", day("11-06"), None, attempt, run_id)).body
            == body
        )
    assert len(groups) > 5 and {group.to_table.call_count for *_, group in groups} == {
        1
    }


def test_live_pull_paginates_across_row_groups(spark, given, monkeypatch):
    monkeypatch.setattr(recording, "ROW_GROUP_BYTES", 16 << 10)
    tokens = [None, *map(filler, range(499)), None]
    pages = [
        response(2, day("11-06"), token=a, next_token=b)
        for a, b in zip(tokens, tokens[1:])
    ]
    inputs = given(
        ingest_runs=[make_ingest_run(n, lookback=1) for n in range(1, 6)],
        api_responses=[*pages, response(4, day("11-06"))],
    )
    assert_rows(
        live_api_pull(spark, inputs.folder).select("run_id", "outcome", "requests"),
        [
            (1, "fail", 1),
            (2, "load", 500),
            (3, "fail", 1),
            (4, "load", 1),
            (5, "fail", 1),
        ],
    )
