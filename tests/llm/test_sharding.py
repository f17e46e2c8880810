"""Test sharding against the optimal solution computed by dynamic programming."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest

from pacemill.llm import sharding
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import make_df


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]
    capacities = prefix_sums
    for _ in range(num_shards - 1):
        capacities = [
            min(max(capacities[k], end - prefix_sums[k]) for k in range(n + 1))
            for n, end in enumerate(prefix_sums)
        ]
    return capacities[-1]


@pytest.mark.parametrize(
    ("shards", "largest"), [(1, 50), (8, 1), (8, 10**9), (5, 300), (200, 9)]
)
def test_boundaries_minimize_max_shard_size(spark, monkeypatch, shards, largest):
    monkeypatch.setattr(sharding, "ZOOM_BITS", 3)
    rng = Random(largest)
    sizes = [1 + int(largest * rng.random() ** 4) for _ in range(150)]
    prefix_sums = list(accumulate(sizes))
    boundaries = sharding.minimax_cuts(
        make_df(spark, "end bigint", zip(prefix_sums)), shards
    )
    assert (
        set(boundaries) <= set(prefix_sums)
        and len(boundaries) == shards
        and boundaries[-1] == prefix_sums[-1]
    )
    assert max(b - a for a, b in pairwise([0, *boundaries])) == min_shard_capacity(
        sizes, shards
    )


@pytest.mark.parametrize("with_long_text", [False, True])
def test_assigns_every_row_a_slot_and_colocates_identical_texts(spark, with_long_text):
    rows = [
        (n, generate_text(n, 5 + n) if n % 3 else "a third of all rows")
        for n in range(150)
    ]
    rows += [
        row for row in make_edge_case_rows() if with_long_text or row[1] != LONG_TEXT
    ]
    sharded_rows = collect_records(
        sharding.shard_documents(documents(spark, rows), 8, ["doc_id", "text"])
    )
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )

    slots_by_shard = defaultdict(list)
    size_by_shard = Counter()
    size_by_text = Counter()
    shard_by_text = {}
    for row in sorted(sharded_rows, key=lambda row: (row["shard"], row["slot"])):
        text = row["text"] or ""
        assert row["size"] == len(text.encode()) + 1
        assert shard_by_text.setdefault(text, row["shard"]) == row["shard"]
        slots_by_shard[row["shard"]].append(row["slot"])
        size_by_shard[row["shard"]] += row["size"]
        size_by_text[text] += row["size"]
    assert (
        list(slots_by_shard) == list(range(len(slots_by_shard)))
        and len(slots_by_shard) <= 8
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(size_by_shard.values()) == min_shard_capacity(
        list(size_by_text.values()), 8
    )


def test_empty_input_returns_no_rows(no_documents):
    assert not collect_records(sharding.shard_documents(no_documents, 8))
