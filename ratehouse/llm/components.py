"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and even long chains converge in a few iterations. Minimum
neighbours are computed by aggregation, so a high-degree node's edges never end up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratehouse.llm.joins import null_safe_join
from ratehouse.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given id pairs, map each non-root id (``high``) to its component's minimum id (``low``)."""
    endpoints = edges.toDF("one", "other").where("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = null_safe_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = null_safe_join(edges, _find_min_neighbours(edges), ["high"])
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, downwards)"
    )
    is_unresolved = F.max("downwards") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .where("tangled")
        .count()
    )
