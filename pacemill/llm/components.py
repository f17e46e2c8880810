"""Distributed connected components. The graph does not need to fit on one machine.

Each iteration first contracts every partition's edges into stars, which needs no shuffle.
Components that span partitions are then merged by the large-star and small-star steps of
Kiveris et al. (2014). No step adds edges, and high-degree nodes are only aggregated or joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pacemill.llm.tables import aggregate_by_key, materialize
from pacemill.llm.texts import Batches

EDGES_PER_TASK = 1_000_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each non-root node to the smallest node in its component within ``edges``."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    num_partitions = edges.count() // edges_per_task + 1
    return edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "node long, root long"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    unresolved = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _link_to_min_neighbor(edges: DataFrame) -> DataFrame:
    def get_min_neighbors(df: DataFrame) -> DataFrame:
        return aggregate_by_key(df, "node", F.min("root").alias("lowest"))

    large_star = edges.join(
        get_min_neighbors(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    large_star = large_star.select("node", coalesce("lowest", "root").alias("root"))
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = large_star.join(get_min_neighbors(large_star), "node")
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its component's minimum, ``root``.

    Root nodes have no output row. Duplicate edges and self-loops are allowed.
    """
    edges = pairs.toDF("node", "root")
    while True:
        stars = materialize(_contract_edges(materialize(edges), edges_per_task))
        if _is_star_forest(stars):
            return stars
        edges = _link_to_min_neighbor(stars)
