"""Tests for the generic operators against brute-force reference implementations."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings, strategies
from pyspark.sql.functions import col, spark_partition_id

from pacemill.operators import diff, graph, intervals, series
from pacemill.operators.joins import BroadcastKeySet
from pacemill.operators.ordered import with_range_partitioned_window
from pacemill.session import materialize
from tests.comparing import assert_rows, get_physical_plan
from tests.made_up import day, make_df

START = datetime(2026, 4, 1, tzinfo=UTC)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_range_partitioned_window_is_correct_when_hot_key_spans_partitions(
    spark, many_slices
):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            position,
            rng.choice([None, 1, 5, -2]),
        )
        for position in range(400)
    ]
    expected = []
    for key in ("hot", "a", "z", None):
        group_rows = [row for row in rows if row[0] == key]
        values = [None, *[value for *_, value in group_rows], None]
        for i, row in enumerate(group_rows, 1):
            running_total = sum(filter(None, values[: i + 1]))
            expected.append((*row, running_total, values[i - 1], values[i + 1]))

    value = col("value")
    result_df = with_range_partitioned_window(
        make_df(spark, "key string, position int, value int", rows),
        ["key"],
        ["position"],
        totals={"so_far": value},
        previous={"before": value},
        following={"after": value},
    )
    assert_rows(result_df, expected)
    rows_with_partition_id = result_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == "hot"}) > 1


def test_interval_totals_match_range_join(spark, many_slices):
    rng = Random(2)

    def random_timestamp():
        return rng.choice([START + timedelta(minutes=rng.randrange(30))] * 9 + [None])

    points = [
        (rng.choice([1, 1, 2]), random_timestamp(), rng.choice([None, 1, -3, 7]))
        for _ in range(300)
    ]
    interval_rows = [
        (rng.choice([1, 1, 2, 3]), name, random_timestamp(), random_timestamp())
        for name in range(120)
    ]
    expected = []
    for subject, name, start, end in interval_rows:
        subject_points = [
            (ts, value)
            for point_subject, ts, value in points
            if point_subject == subject and ts
        ]
        matched_values = [
            value for ts, value in subject_points if start and end and start <= ts < end
        ]
        expected.append(
            (subject, name, len(matched_values), sum(filter(None, matched_values)))
        )

    totals_df = intervals.sum_points_in_intervals(
        make_df(
            spark,
            "subject_id int, name int, start_time timestamp, end_time timestamp",
            interval_rows,
        ),
        make_df(spark, "subject_id int, start_time timestamp, value bigint", points),
        "value",
    )
    assert_rows(totals_df, expected)


def test_flag_near_anchor_matches_pairwise_comparison(spark):
    rng = Random(3)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    tolerance = 3
    events = [
        (rng.choice([1, 2]), n, rng.randrange(-900, 900), n % 3 == 0)
        for n in range(1200)
    ]
    anchors = [(subject, ts) for subject, _, ts, is_anchor in events if is_anchor]
    expected = [
        (
            event_id,
            any(
                s == subject and abs(ts - anchor_ts) <= tolerance
                for s, anchor_ts in anchors
            ),
        )
        for subject, event_id, ts, is_anchor in events
        if not is_anchor
    ]
    rows = [
        (s, event_id, epoch + timedelta(microseconds=ts), flag)
        for s, event_id, ts, flag in events
    ]
    events_df = make_df(
        spark, "subject_id int, number int, start_time timestamp, anchor boolean", rows
    )
    flagged_df = intervals.flag_near_anchor(events_df, col("anchor"), tolerance)
    assert_rows(flagged_df.select("number", "is_near"), expected)


def test_date_spine_skips_reversed_or_null_bounds(spark):
    bounds = [
        (day("04-01"), day("04-15")),
        (day("04-02"), day("04-01")),
        (None, day("04-01")),
    ]
    bounds_df = make_df(spark, "first date, last date", bounds)
    spine_df = series.date_spine(bounds_df, col("first"), col("last"), step=7)
    assert_rows(
        spine_df.select("activity_date"), zip(map(day, ["04-01", "04-08", "04-15"]))
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.dictionaries(
        strategies.tuples(strategies.integers(1, 2), strategies.integers(0, 14)),
        strategies.sampled_from([None, 1, 2]),
        min_size=5,
    )
)
def test_fill_gaps_and_find_runs_match_brute_force(spark, values):
    def offset_to_date(offset: int):
        return day("04-01") + timedelta(offset)

    expected_filled, expected_runs = [], []
    for subject in {subject for subject, _ in values}:
        observed_offsets = sorted(
            offset for row_subject, offset in values if row_subject == subject
        )
        all_offsets = range(observed_offsets[0], observed_offsets[-1] + 1)
        expected_filled += [
            (subject, offset_to_date(n), values.get((subject, n)) or 0)
            for n in all_offsets
        ]
        states = {n: values.get((subject, n), "absent") for n in all_offsets}
        for state, group in groupby(all_offsets, states.get):
            days = list(group)
            if state != "absent":
                is_latest = days[-1] == observed_offsets[-1]
                expected_runs.append(
                    (
                        subject,
                        state,
                        offset_to_date(days[0]),
                        offset_to_date(days[-1]),
                        len(days),
                        is_latest,
                    )
                )

    rows = [
        (subject, offset_to_date(offset), value)
        for (subject, offset), value in values.items()
    ]
    df = make_df(spark, "subject_id int, activity_date date, value int", rows)
    assert_rows(series.fill_gaps(df, ["value"]), expected_filled)
    assert_rows(series.find_runs(df, col("value")), expected_runs)


@pytest.mark.parametrize(
    ("limit", "joins"),
    [
        (10_000, {"BroadcastHashJoin"}),
        (100, {"BroadcastHashJoin", "SortMergeJoin"}),
        (0, {"SortMergeJoin"}),
    ],
)
def test_key_set_respects_broadcast_limit(spark, monkeypatch, limit, joins):
    monkeypatch.setattr("pacemill.operators.joins.BROADCAST_LIMIT_BYTES", limit)
    dates = [day("04-01"), day("04-02"), day("04-03"), None]
    rows = [(subject, date) for subject in [*range(30), None] for date in dates] * 2
    keys = [(subject, dates[0]) for subject in range(20)] + [
        (None, dates[1]),
        (3, None),
        (3, None),
    ]
    schema = "subject_id int, activity_date date"
    key_set = BroadcastKeySet(
        make_df(spark, schema, keys), "activity_date" if limit else None
    )
    df = make_df(spark, schema, rows)

    plan = get_physical_plan(key_set.inside(df))
    assert {
        join for join in ("BroadcastHashJoin", "SortMergeJoin") if join in plan
    } == joins
    assert_rows(key_set.inside(df), [row for row in rows if row in keys])
    assert_rows(key_set.outside(df), [row for row in rows if row not in keys])


def test_diff_operators_are_null_safe(spark):
    schema = "key string, value int"
    left_df = make_df(
        spark, schema, [(None, None), ("gone", None), ("same", 1), ("edited", None)]
    )
    right_df = make_df(
        spark, schema, [(None, None), ("new", 3), ("same", 1), ("edited", 2)]
    )
    assert_rows(
        diff.detect_changes(left_df, right_df, "value"),
        [
            ("gone", "deleted", None, None),
            ("new", "inserted", None, 3),
            ("edited", "updated", None, 2),
        ],
    )
    assert_rows(
        diff.symmetric_difference(left_df.union(left_df), right_df),
        [
            ("left", "gone", None),
            ("left", "edited", None),
            ("right", "edited", 2),
            ("right", "new", 3),
        ],
    )


def _random_edges(seed: int) -> set[tuple[int, int]]:
    rng = Random(seed)
    return {(rng.randrange(60), rng.randrange(60)) for _ in range(70)}


GRAPHS = {
    "random with cycles": _random_edges(4),
    "long chain with a shortcut": {*pairwise(range(300)), (0, 150), (299, 299)},
    "hub": {
        *[(n, 100) for n in range(40)],
        *[(100, n) for n in range(40, 80)],
        (79, 80),
        (80, 81),
    },
    "empty": set(),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_reachability_and_depths_match_brute_force(spark, edges):
    children = defaultdict(set)
    for src, dst in edges:
        children[src].add(dst)
    origins = [0, 1, 17, 999]
    nodes = {node for edge in edges for node in edge}

    def traverse(frontier: set[int]):
        for hops in range(1, 2 * len(nodes) + 1):
            frontier = {child for node in frontier for child in children[node]}
            yield from ((node, hops) for node in frontier)

    expected_distances = [
        (origin, node, hops)
        for origin in origins
        for node, hops in dict(reversed(list(traverse({origin})))).items()
    ]
    expected_depths = [
        (n, hops if hops < len(nodes) else None)
        for n, hops in dict(traverse(nodes)).items()
    ]

    edges_df = make_df(spark, "src int, dst int", edges)
    origins_df = make_df(spark, "origin int, node int", zip(origins, origins))
    assert_rows(graph.find_reachable_nodes(origins_df, edges_df), expected_distances)
    assert_rows(graph.depths(edges_df), expected_depths)


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_descendant_counts_match_brute_force(spark, edges):
    counted_nodes = {node for node in range(310) if node % 5}
    expected = []
    for node in counted_nodes:
        descendants, frontier = set(), {node}
        while frontier := {dst for src, dst in edges if src in frontier} - descendants:
            descendants |= frontier
        expected.append(
            (node, node in descendants, len(descendants & counted_nodes - {node}))
        )

    nodes_df = make_df(spark, "node int", zip(counted_nodes))
    edges_df = make_df(spark, "src int, dst int", edges)
    assert_rows(graph.descendant_counts(nodes_df, edges_df), expected)


def test_reachability_converges_quickly_on_chains_and_avoids_row_explosion_on_hubs(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    origins_df = make_df(spark, "node int", [(0,)])
    graph.find_reachable_nodes(
        origins_df, make_df(spark, "src int, dst int", pairwise(range(200)))
    )
    assert len(row_counts) < 20

    row_counts.clear()
    graph.find_reachable_nodes(
        origins_df, make_df(spark, "src int, dst int", GRAPHS["hub"])
    )
    assert max(row_counts) < len(GRAPHS["hub"])


def test_each_iteration_materializes_only_new_rows(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for name, value in (
        ("materialize", materialize_and_count),
        ("LEAP_BUDGET", 0),
        ("PASSES_PER_BUNDLE", 3),
    ):
        monkeypatch.setattr(graph, name, value)
    chain_df = make_df(spark, "src int, dst int", pairwise(range(6)))
    reachable_df = graph.find_reachable_nodes(
        make_df(spark, "node int", [(0,)]), chain_df
    )
    assert_rows(reachable_df, [(n, n) for n in range(1, 6)])
    assert row_counts == [1, 1, 1, 1, 3, 1, 0]
