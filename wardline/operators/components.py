"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n nodes converges in O(log n)
iterations. No step collects a node's neighbours in a single task, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wardline.operators.joins import join_salted
from wardline.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node; a component's ID is its smallest node.

    ``raw_edges`` must have two non-null columns of the same orderable type. Direction and duplicates are ignored.
    """
    edges = _materialize_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(
            _small_star(_large_star(edges), same_high_ends=edges)
        )
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _materialize_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from ``high`` to ``low``, then deduplicate and materialize them."""
    endpoints = raw_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = endpoints.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    return materialize(edges.distinct(), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("target"))
        .withColumnRenamed("high", "low")
    )
    return join_salted(edges, min_neighbours, ["low"]).select(
        "high", coalesce("target", "low").alias("low")
    )


def _small_star(edges: DataFrame, same_high_ends: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("target"))
    source = when(col("low") == col("target"), col("high")).otherwise(col("low"))
    return join_salted(
        edges, min_neighbours, ["high"], "inner", sample_from=same_high_ends
    ).select(source, "target")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high_end)"
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high_end").alias("has_smaller")
    )
    return nodes.filter(col("has_smaller") & (col("degree") > 1)).isEmpty()
