"""Connected components via large-star/small-star (Kiveris et al., 2014), in about log n materialised iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from askframe.sources.scratch import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    Neighbours of high-degree nodes are never collected. Their minimum is computed by partial aggregation and joined
    back, which lets Spark split skewed partitions.
    """
    edges = snapshot(edges.distinct())
    while not _is_star_forest(edges):
        edges = snapshot(_small_star(snapshot(_large_star(edges))).distinct())
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of each edge's ``endpoint_col``, or null if there are none.

    The join key is derived from an aggregate so that the join gets its own shuffles, where Spark can split hot keys.
    """
    min_neighbours = edges.groupBy("node").agg(
        F.min("node").alias("key"), F.min("root").alias("least")
    )
    return edges.join(
        min_neighbours.select(col("key").alias(endpoint_col), "least"),
        endpoint_col,
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges, "node").select(
        source_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    symmetric_edges = edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )
    degrees = symmetric_edges.groupBy("centre").agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("degree > 1 AND least < centre").isEmpty()
