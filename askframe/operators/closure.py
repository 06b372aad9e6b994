"""Reachability in graphs and hierarchies: transitive closure, shortest paths, descendants and ancestors."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, isnull, lit

from askframe.sources.scratch import counted_snapshot, snapshot
from askframe.sources.tables import broadcast_if_small

# Number of traversal levels compacted into one table, to keep query plans small.
_LEVELS_PER_TABLE = 16


def transitive_closure(
    edges: DataFrame, source: str, target: str, max_depth: int | None = None
) -> DataFrame:
    """Return each ``source`` and ``target`` pair reachable within ``max_depth`` hops, with the fewest hops as ``depth``.

    A node on a cycle reaches itself. Edges with a null endpoint are ignored, and duplicate edges count once.

    Each iteration doubles the depth covered, so a chain of a million hops takes twenty. Once all shortest paths up to
    ``covered_depth`` are known, any longer one up to twice that length is a path of exactly ``covered_depth`` hops
    followed by a known path. Each iteration materializes only its new pairs, which also truncates the lineage.
    """
    _check_depth(max_depth)
    valid_edges = (
        edges.select(col(source).alias("start"), col(target).alias("end"))
        .dropna()
        .distinct()
    )
    covered_depth = 1
    closure, frontier = _materialize_with_frontier(
        valid_edges.withColumn("depth", lit(1)), covered_depth
    )
    while frontier is not None and (max_depth is None or covered_depth < max_depth):
        prefixes = frontier.selectExpr("start", "end AS middle", "depth AS steps")
        # Zero-length prefixes bring in the known paths of each active start node, so shorter paths take precedence.
        # Start nodes with no paths left to extend are not reprocessed.
        empty_prefixes = (
            frontier.select("start")
            .distinct()
            .selectExpr("start", "start AS middle", "0 AS steps")
        )
        paths = prefixes.union(empty_prefixes).join(
            closure.withColumnRenamed("start", "middle"), "middle"
        )
        if max_depth is not None:
            paths = paths.filter(col("steps") + col("depth") <= max_depth)
        shortest = paths.groupBy("start", "end").agg(
            F.min(col("steps") + col("depth")).alias("depth")
        )
        new_pairs, frontier = _materialize_with_frontier(
            shortest.filter(col("depth") > covered_depth), 2 * covered_depth
        )
        closure = closure.unionByName(new_pairs)
        covered_depth *= 2
    return closure.toDF(source, target, "depth")


def find_shortest_paths(
    start_nodes: DataFrame,
    edges: DataFrame,
    source: str,
    target: str,
    max_depth: int | None = None,
) -> DataFrame:
    """Return the shortest path from each ``start`` to every other ``node`` reachable within ``max_depth`` hops.

    ``start_nodes`` must have a single column. ``depth`` is the minimum hop count, and ``path`` is the lexicographically
    smallest node list of that depth, including both endpoints. Null and duplicate start nodes and edges are ignored,
    and cycles never cause a node to be revisited.

    Runs a breadth-first search from all start nodes at once. Each level joins its frontier to the edges and drops nodes
    already visited from the same start. Only paths are materialized; the edges are scanned, with no shuffle while the
    frontier is small. For all nodes, or for thousands of levels, ``transitive_closure`` needs fewer iterations.
    """
    _check_depth(max_depth)
    valid_edges = edges.select(
        col(source).alias("node"), col(target).alias("next")
    ).dropna()
    distinct_starts = start_nodes.toDF("start").dropna().distinct()
    frontier = snapshot(
        distinct_starts.selectExpr("start", "start AS node", "array(start) AS path")
    )
    compacted_paths = frontier.limit(0)
    recent_paths = frontier
    for depth in itertools.islice(itertools.count(1), max_depth):
        outgoing_edges = valid_edges.join(broadcast_if_small(frontier), "node")
        neighbors = outgoing_edges.groupBy("start", col("next").alias("node")).agg(
            F.min("path").alias("path")
        )
        unvisited = neighbors.join(
            compacted_paths.union(recent_paths), ["start", "node"], "anti"
        )
        frontier, count = counted_snapshot(
            unvisited.withColumn("path", array_append("path", col("node")))
        )
        if not count:
            break
        recent_paths = recent_paths.union(frontier)
        if depth % _LEVELS_PER_TABLE == 0:
            compacted_paths = compacted_paths.union(
                snapshot(recent_paths.hint("rebalance"))
            )
            recent_paths = frontier.limit(0)
    return (
        compacted_paths.union(recent_paths)
        .selectExpr("start", "node", "size(path) - 1 AS depth", "path")
        .filter("depth > 0")
    )


def with_descendants(roots: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each distinct ``node`` in ``roots`` together with all of its descendants.

    ``parents`` must have at most one ``parent`` per ``node``; cycles are allowed. Uses pointer jumping: each iteration
    doubles the distance to the ancestor a node points to, until that ancestor is known to be in a root's subtree or the
    chain ends. Depths below a root are contiguous, so the loop stops at the first iteration that finds no new nodes.
    """
    visited = roots.select("node")
    pending = snapshot(
        parents.select("node", "parent").dropna().join(visited, "node", "anti")
    )
    while True:
        # Visited nodes are marked by a null pointer.
        ancestors = pending.unionByName(visited, allowMissingColumns=True).toDF(
            "parent", "further"
        )
        pointers = pending.join(broadcast_if_small(ancestors), "parent").selectExpr(
            "node", "further AS parent"
        )
        pointers, count = counted_snapshot(pointers, isnull("parent"))
        if not count:
            return visited
        visited = visited.union(pointers.filter(isnull("parent")).select("node"))
        pending = pointers.dropna()


def with_ancestors(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each distinct ``node`` in ``nodes`` together with all of its ancestors.

    ``parents`` must have at most one ``parent`` per ``node``; cycles are allowed. Uses pointer jumping: each iteration
    follows the ancestor pointers of all visited nodes, then doubles the pointer distance. Only unvisited nodes are
    added, so an ancestor shared by many chains is stored once.
    """
    visited = nodes.select("node")
    pointers = parents.select("node", "parent").dropna()
    while True:
        pointers = snapshot(pointers)
        ancestors = (
            pointers.join(broadcast_if_small(visited), "node", "semi")
            .selectExpr("parent AS node")
            .distinct()
        )
        unvisited, count = counted_snapshot(
            ancestors.join(broadcast_if_small(visited), "node", "anti")
        )
        if not count:
            return visited
        next_hops = broadcast_if_small(pointers.toDF("parent", "further"))
        visited = visited.union(unvisited)
        pointers = pointers.join(next_hops, "parent").selectExpr(
            "node", "further AS parent"
        )


def _check_depth(max_depth: int | None) -> None:
    if max_depth is not None and max_depth < 1:
        raise ValueError("max_depth must be at least 1, or None for no limit")


def _materialize_with_frontier(
    paths: DataFrame, covered_depth: int
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``paths`` and return them with the frontier of extendable paths, or None if the frontier is empty."""
    is_frontier = expr(f"depth = {covered_depth} AND start <> end")
    materialized, count = counted_snapshot(paths, is_frontier)
    return materialized, materialized.filter(is_frontier) if count else None
