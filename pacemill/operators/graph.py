"""Traversal of a directed graph stored as an edge table with ``src`` and ``dst`` columns.

Each pass extends the frontier with one join and materializes only new rows. While the cost is low,
the edge table is also self-joined into shortcut edges (``leaps``) of 2, 4, 8... hops, so a long
chain takes a logarithmic number of passes. At a high-degree node the self-join would pair every
parent with every child, so doubling stops. Cycles are allowed and path length is unbounded.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
)

from pacemill.functions.measures import zero_if_null
from pacemill.operators.joins import union_all
from pacemill.session import run_in_parallel, materialize

# The stride is doubled only if the self-join yields at most this many rows per original edge.
LEAP_BUDGET = 8

# The results of this many completed passes are compacted into one table to keep query plans small.
PASSES_PER_BUNDLE = 16


def _iter_shortcut_edges(
    edges: DataFrame, within: Sequence[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the node pairs joined by a path of ``stride`` edges, and the stride, for each pass."""
    leaps, stride = edges, 1
    yield leaps, stride
    max_join_rows = LEAP_BUDGET * edges.count()
    while _estimate_self_join_size(leaps, within) <= max_join_rows:
        left = leaps.withColumnRenamed("dst", "via")
        right = leaps.withColumnRenamed("src", "via")
        leaps = materialize(left.join(right, [*within, "via"]).drop("via").distinct())
        stride *= 2
        yield leaps, stride
    while True:
        yield leaps, stride


def _estimate_self_join_size(leaps: DataFrame, within: Sequence[str]) -> float:
    """Estimate the row count of a self-join of ``leaps`` from node in- and out-degrees."""
    endpoints_df = leaps.select(
        *within, posexplode(array("src", "dst")).alias("incoming", "node")
    )
    pair_count = F.sum("incoming").cast("double") * F.sum(1 - col("incoming"))
    pair_counts_df = endpoints_df.groupBy(*within, "node").agg(
        pair_count.alias("pairs")
    )
    return pair_counts_df.agg(zero_if_null(F.sum("pairs"))).first()[0]


def _extend_paths(
    paths: DataFrame, leaps: DataFrame, stride: int, within: Sequence[str]
) -> DataFrame:
    return (
        paths.withColumnRenamed("node", "src")
        .join(leaps, [*within, "src"])
        .withColumns({"node": col("dst"), "hops": col("hops") + stride})
        .select(*paths.columns)
    )


def _iter_traversal_passes(
    candidates_df: DataFrame,
    shortcuts: Iterator[tuple[DataFrame, int]],
    expand_frontier: Callable[[DataFrame, DataFrame, int], DataFrame],
    compute_delta: Callable[[DataFrame, DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """Yield each pass's new rows, the accumulated rows, and the maximum hop count searched so far.

    Args:
        candidates_df: The rows reached after one hop.
        expand_frontier: Extends a frontier along shortcut edges of a given stride.
        compute_delta: Takes the candidate and visited rows and returns the new rows.
    """
    compacted_df, completed, frontiers, max_hops = candidates_df.limit(0), [], {}, 1
    while True:
        materialize_delta = partial(
            materialize,
            compute_delta(
                candidates_df,
                union_all([compacted_df, *completed, *frontiers.values()]),
            ),
        )
        delta_df, (leaps, stride) = run_in_parallel(
            candidates_df.sparkSession, [materialize_delta, partial(next, shortcuts)]
        )
        frontiers[max_hops] = delta_df
        yield delta_df, union_all(
            [compacted_df, *completed, *frontiers.values()]
        ), max_hops
        completed += [
            frontiers.pop(hops) for hops in list(frontiers) if hops <= max_hops - stride
        ]
        if len(completed) >= PASSES_PER_BUNDLE:
            compacted_df = compacted_df.unionByName(
                materialize(union_all(completed).hint("rebalance"))
            )
            completed = []
        candidates_df = expand_frontier(union_all(frontiers.values()), leaps, stride)
        max_hops += stride


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` reachable from a start node by one or more edges, with minimum ``hops``.

    Args:
        start_nodes: A ``node`` column and any labels. Nodes with equal labels share one search.
        edges: Distinct edges. They are read in every pass, so they should be materialized.
        within: Columns in both tables that partition the graph into independent subgraphs.
    """

    def filter_unvisited(candidates_df: DataFrame, visited_df: DataFrame) -> DataFrame:
        min_hops_df = candidates_df.groupBy(*start_nodes.columns).agg(
            F.min("hops").alias("hops")
        )
        return min_hops_df.join(visited_df, start_nodes.columns, "left_anti")

    expand_frontier = partial(_extend_paths, within=within)
    first_hop_df = expand_frontier(start_nodes.withColumn("hops", lit(0)), edges, 1)
    return next(
        paths
        for delta_df, paths, max_hops in _iter_traversal_passes(
            first_hop_df,
            _iter_shortcut_edges(edges, within),
            expand_frontier,
            filter_unvisited,
        )
        if delta_df.filter(col("hops") == max_hops).isEmpty()
    )


def depths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with an incoming edge and the longest path length to it as ``depth``.

    The depth is null for nodes on or downstream of a cycle, where path length is unbounded.
    """

    def get_longest_paths(paths: DataFrame, *_: DataFrame) -> DataFrame:
        return paths.groupBy("node").agg(F.max("hops").alias("hops"))

    first_hop_df = edges.select(col("dst").alias("node"), lit(1).alias("hops"))
    passes = _iter_traversal_passes(
        first_hop_df,
        _iter_shortcut_edges(edges, ()),
        partial(_extend_paths, within=()),
        get_longest_paths,
    )
    previous_active_count = None
    while True:
        delta_df, paths, max_hops = next(passes)
        # The set of nodes at max_hops shrinks each pass until all are reachable from a cycle.
        active_count = delta_df.filter(col("hops") == max_hops).count()
        if active_count in (0, previous_active_count):
            depth = when(col("hops") < max_hops, col("hops"))
            return get_longest_paths(paths).select("node", depth.alias("depth"))
        previous_active_count = active_count


def descendant_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each node's ``descendants`` among the other ``nodes``, and flag if it is ``on_cycle``.

    One row per node pair would be too many around a high-degree node. Instead, nodes are indexed
    in name order to keep related ones close, and descendants propagate upstream as 64-bit bitmaps.
    """
    node_bits_df = materialize(
        nodes.orderBy("node")
        .withColumn("number", monotonically_increasing_id())
        .select(
            "node",
            shiftright("number", 6).alias("word"),
            expr("shiftleft(1L, int(number & 63))").alias("bits"),
        )
    )

    def propagate_upstream(
        bitmaps_df: DataFrame, leaps: DataFrame, *_: int
    ) -> DataFrame:
        joined_df = bitmaps_df.withColumnRenamed("node", "dst").join(leaps, "dst")
        return joined_df.select(col("src").alias("node"), "word", "bits")

    def get_new_bits(candidates_df: DataFrame, visited_df: DataFrame) -> DataFrame:
        combined_df = union_all(
            [candidates_df, visited_df.withColumnRenamed("bits", "known")]
        )
        new_bits = bit_or("bits").bitwiseAND(bitwise_not(zero_if_null(bit_or("known"))))
        return (
            combined_df.groupBy("node", "word")
            .agg(new_bits.alias("bits"))
            .filter("bits != 0")
        )

    # Each bit is stored once per node, so bit counts can be summed without merging the bitmaps.
    passes = _iter_traversal_passes(
        propagate_upstream(node_bits_df, edges),
        _iter_shortcut_edges(edges, ()),
        propagate_upstream,
        get_new_bits,
    )
    descendants_df = next(
        bitmaps_df for delta_df, bitmaps_df, _ in passes if delta_df.isEmpty()
    )

    self_bit = when(
        col("word") == col("own_word"), col("bits").bitwiseAND(col("own_bit"))
    )
    self_count = count_if(self_bit != 0)
    return (
        node_bits_df.toDF("node", "own_word", "own_bit")
        .join(descendants_df, "node", "left")
        .groupBy("node")
        .agg(
            (self_count > 0).alias("on_cycle"),
            (zero_if_null(F.sum(bit_count("bits"))) - self_count).alias("descendants"),
        )
    )
