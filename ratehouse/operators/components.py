"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count is logarithmic in the longest path's length, and the edge count never grows.
Between iterations each task also contracts its local edges, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from ratehouse.operators.joins import lookup_join
from ratehouse.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 200


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots are omitted."""
    edges = (
        df.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )
    while True:
        edges = materialize(_contract_within_partitions(edges), "links")
        if _has_converged(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges))


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
            nodes, endpoints = np.unique(
                np.concatenate(chunk.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            is_leaf = nodes[root] != nodes
            yield pa.record_batch(
                [nodes[is_leaf], nodes[root[is_leaf]]], schema=chunk.schema
            )

    return edges.mapInArrow(contract_batches, edges.schema)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        neighbours.where("other > node")
        .selectExpr("other AS node", "lowest AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges)
    new_edges = neighbours.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    not_converged = expr("count(*) > 1 AND min(other) < node").alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .where("unsettled")
        .isEmpty()
    )
