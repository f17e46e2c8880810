"""Cluster similar texts from candidate buckets without an all-pairs join within each bucket.

Two nodes share an edge if they are in the same bucket and their shingle sets meet the similarity
threshold. Only the connected components are needed, so pairs that are already connected can be
skipped. This keeps a cluster of a million near duplicates cheap to process:

1. Compare each node with the most central member of each of its buckets. This connects most
   clusters.
2. Keep only the nodes in buckets that still span multiple components, and sort their shingles by
   frequency. The overlap of two sets is bounded by the shingles remaining in each, starting at
   their rarest common shingle (Xiao et al., 2008). This bound prunes nodes that share only
   boilerplate, or too little of the same source text, before any pairs are generated.
3. Compare each remaining node with the most complete members of the largest component containing
   the shingle. Only if that also fails, pair it with every candidate that passes the bound.

No connection is missed that an all-pairs comparison within every bucket would find.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pacemill.llm.components import connected_components
from pacemill.llm.tables import aggregate_by_key, materialize
from pacemill.operators.joins import union_all

MEMBERS_PER_BLOCK = 512


@dataclass(frozen=True)
class JaccardThreshold:
    """Texts match if the Jaccard similarity of their word shingles is at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        overlap = overlap.cast("long")
        return 100 * overlap >= self.percent * (size - overlap + other_size)


def _prefix_other_columns(df: DataFrame, *join_keys: str) -> DataFrame:
    renames = {name: f"other_{name}" for name in df.columns if name not in join_keys}
    return df.withColumnsRenamed(renames)


def join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` onto both sides of each (``node``, ``other_node``) pair."""
    return pairs.join(nodes, "node").join(_prefix_other_columns(nodes), "other_node")


def _pair_with_bucket_leaders(buckets: DataFrame) -> DataFrame:
    leader = F.max(struct("centrality", "node"))["node"].alias("other_node")
    with_leaders = buckets.join(aggregate_by_key(buckets, "key", leader), "key")
    return (
        with_leaders.filter("node != other_node")
        .select("node", "other_node")
        .distinct()
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs under more than one ``root``, adding the key's ``count``."""
    spans_components = (F.min("root") < F.max("root")).alias("spans")
    key_stats = aggregate_by_key(df, key, count("*").alias("count"), spans_components)
    return df.join(key_stats.filter("spans").drop("spans"), key)


def _get_unresolved_nodes(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components, each with its ``root``."""
    root = coalesce("root", "node").alias("root")
    members = buckets.join(roots, "node", "left").select("key", "node", root)
    return (
        _filter_cross_component_keys(members, "key").select("node", "root").distinct()
    )


def _get_prefix_shingles(
    nodes: DataFrame, node_shingles: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a node shares with a matching node.

    ``left`` counts this shingle plus the node's more frequent shingles that also occur in other
    components.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    exploded = nodes.join(node_shingles, "node").select("node", "root", size, shingle)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    return (
        _filter_cross_component_keys(exploded, "shingle")
        .withColumn("left", row_number().over(frequency_window))
        .filter(similarity.is_reached(col("left"), col("size"), col("left")))
        .drop("count")
    )


def _with_size_classes(prefixes: DataFrame) -> DataFrame:
    """Add each shingle's largest component and its ``classes``, which group its nodes by set size.

    Each class records the node with the highest ``left`` as ``best`` and is split into ``blocks``.
    """
    best = F.max(struct("left", "node", "root")).alias("best")
    num_blocks = ceil(count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    size_classes = prefixes.groupBy("shingle", "size").agg(
        struct("size", best, num_blocks).alias("class")
    )
    shingle_stats = union_all(
        [size_classes, prefixes.groupBy("shingle", "root").count()]
    )
    classes = collect_list("class").alias("classes")
    main_root = F.max(struct("count", "root"))["root"].alias("main_root")
    return prefixes.join(
        aggregate_by_key(shingle_stats, "shingle", classes, main_root), "shingle"
    )


def _can_reach_threshold(
    other_remaining: Column, other_size: Column, similarity: JaccardThreshold
) -> Column:
    return similarity.is_reached(
        least("left", other_remaining), col("size"), other_size
    )


def _get_probe_rows(prefixes: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Explode each prefix row into one row per size ``class`` that could contain a match."""
    candidate_classes = F.filter(
        "classes", lambda c: _can_reach_threshold(c.best.left, c.size, similarity)
    )
    return prefixes.withColumn("class", explode(candidate_classes))


def _pair_with_best_candidates(
    prefixes: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Pair nodes outside the main component with its ``best`` members, keeping both roots."""
    return (
        _get_probe_rows(prefixes.filter("root != main_root"), similarity)
        .filter("class.best.root = main_root")
        .select("node", col("class.best.node").alias("other_node"), "root", "main_root")
        .distinct()
    )


def _pair_across_components(
    prefixes: DataFrame, merged_roots: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Pair nodes from different components that share a shingle and pass the overlap bound.

    The main component and those in ``merged_roots`` are excluded from the probe side, so no pairs
    are generated among them.
    """
    flagged = prefixes.join(
        merged_roots.withColumn("is_main", lit(True)), merged_roots.columns, "left"
    )
    flagged = flagged.withColumn(
        "is_main", coalesce("is_main", expr("root = main_root"))
    )
    all_blocks = explode(sequence(lit(0), col("class.blocks") - 1))
    probes = _get_probe_rows(flagged.filter("NOT is_main"), similarity).withColumn(
        "block", all_blocks
    )
    target_class = F.filter("classes", lambda c: c.size == col("size"))[0]
    target_block = pmod(xxhash64("node"), "class.blocks")
    targets = flagged.withColumn("class", target_class).withColumn(
        "block", target_block
    )
    join_keys = ["shingle", "class", "block"]
    return (
        probes.join(_prefix_other_columns(targets, *join_keys), join_keys)
        .filter("other_is_main OR root < other_root")
        .filter(_can_reach_threshold(col("other_left"), col("other_size"), similarity))
        .select("node", "other_node")
        .distinct()
    )


def find_shared_keys(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``keys`` it shares with other nodes, rarest first.

    ``centrality`` is the total size of those keys' buckets. Nodes with no shared key are dropped.
    """
    node_keys = nodes.select("node", explode("keys").alias("key"))
    keys_by_frequency = sort_array(collect_list(struct("count", "key")))["key"]
    return (
        node_keys.join(
            aggregate_by_key(node_keys, "key", count("*").alias("count")).filter(
                "count > 1"
            ),
            "key",
        )
        .groupBy("node")
        .agg(keys_by_frequency.alias("keys"), F.sum("count").alias("centrality"))
    )


def cluster_similar_nodes(
    nodes: DataFrame,
    node_shingles: DataFrame,
    similarity: JaccardThreshold,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Args:
        nodes: Each ``node`` with its bucket ``keys`` and ``centrality``.
        node_shingles: Each ``node`` with its ``shingles``. Both DataFrames are read repeatedly
            and should be materialized.
        prefilter: Drops (``node``, ``other_node``) pairs before their shingle sets are compared.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        overlap = F.size(array_intersect("shingles", "other_shingles"))
        is_similar = similarity.is_reached(
            overlap, F.size("shingles"), F.size("other_shingles")
        )
        return (
            join_pair_attributes(prefilter(pairs), node_shingles)
            .filter(is_similar)
            .select(*pairs.columns)
        )

    buckets = nodes.select("node", "centrality", explode("keys").alias("key"))
    roots = connected_components(verify_pairs(_pair_with_bucket_leaders(buckets)))
    unresolved = materialize(_get_unresolved_nodes(buckets, roots))
    if unresolved.isEmpty():
        return roots
    prefixes = materialize(
        _with_size_classes(
            materialize(_get_prefix_shingles(unresolved, node_shingles, similarity))
        )
    )
    merged_roots = verify_pairs(
        _pair_with_best_candidates(prefixes, similarity)
    ).select("root", "main_root")
    merged_roots = materialize(merged_roots.distinct())
    edges = verify_pairs(_pair_across_components(prefixes, merged_roots, similarity))
    return connected_components(roots.union(merged_roots).union(edges))
