"""Compute change impact, depth and source lineage from tables of models, edges and changed files.

Paths may pass through datasets that are not models, so those are filtered out only after traversal.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    lit,
    sort_array,
    when,
)

from pacemill.functions.parsing import unquoted
from pacemill.operators.graph import depths, descendant_counts, find_reachable_nodes
from pacemill.operators.joins import union_all
from pacemill.operators.series import cross_join_values
from pacemill.session import run_in_parallel, materialize


class LineageGraph:
    """Model dependency graph, with tool-specific quoting stripped from identifiers."""

    def __init__(self, models: DataFrame, edges: DataFrame):
        self._files = models.select(unquoted("model_name").alias("node"), "file_path")
        self._models = self._files.select("node").distinct()
        self._edges = materialize(
            edges.select(
                unquoted("src").alias("src"), unquoted("dst").alias("dst")
            ).distinct()
        )

    def change_impact(self, changes: DataFrame) -> DataFrame:
        """Return each change's modified, upstream and downstream models, excluding siblings.

        ``parents`` lists a model's direct upstreams in that set, which is enough to draw the graph.
        """
        changed_files = changes.filter(col("file_path").endswith(".sql")).distinct()
        seeds = (
            changed_files.join(self._files, "file_path")
            .select("change_id", "node")
            .distinct()
        )
        reversed_edges = self._edges.select(
            col("dst").alias("src"), col("src").alias("dst")
        )
        bidirectional_edges = self._edges.withColumn(
            "role", lit("downstream")
        ).unionByName(reversed_edges.withColumn("role", lit("upstream")))
        start_nodes = cross_join_values(seeds, "role", ["upstream", "downstream"])
        reachable = find_reachable_nodes(
            start_nodes, bidirectional_edges, within=["role"]
        )
        role_flags = [
            bool_or(col("role") == role).alias(f"is_{role}")
            for role in ("changed", "upstream", "downstream")
        ]
        impacted = materialize(
            union_all([reachable, seeds.withColumn("role", lit("changed"))])
            .groupBy("change_id", "node")
            .agg(*role_flags)
            .join(self._models, "node", "left_semi")
        )
        parents = (
            impacted.join(self._edges.withColumnRenamed("dst", "node"), "node")
            .join(
                impacted.withColumnRenamed("node", "src"),
                ["change_id", "src"],
                "left_semi",
            )
            .groupBy("change_id", "node")
            .agg(array_join(sort_array(collect_list("src")), ",").alias("parents"))
        )
        return (
            impacted.join(parents, ["change_id", "node"], "left")
            .fillna({"parents": ""})
            .withColumnRenamed("node", "model_name")
        )

    def model_depths(self) -> DataFrame:
        """Return each model's ``depth``, ``on_cycle`` flag and downstream model count."""
        counts, node_depths = run_in_parallel(
            self._edges.sparkSession,
            [
                partial(descendant_counts, self._models, self._edges),
                partial(depths, self._edges),
            ],
        )
        depth = when(col("has_parents"), col("depth")).otherwise(0)
        return counts.join(
            node_depths.withColumn("has_parents", lit(True)), "node", "left"
        ).select(
            col("node").alias("model_name"),
            depth.alias("depth"),
            "on_cycle",
            col("descendants").alias("downstream_models"),
        )

    def model_sources(self) -> DataFrame:
        """Return each model's external sources, with the shortest path length as ``hops``."""
        internal_nodes = (
            self._edges.select(col("dst").alias("node")).union(self._models).distinct()
        )
        sources = (
            self._edges.select(col("src").alias("node"))
            .distinct()
            .join(internal_nodes, "node", "left_anti")
            .withColumn("source_name", col("node"))
        )
        return (
            find_reachable_nodes(sources, self._edges)
            .join(self._models, "node", "left_semi")
            .select(col("node").alias("model_name"), "source_name", "hops")
        )
