"""Cluster 64-bit fingerprints by Hamming distance, using a range join on per-segment popcounts.

Each fingerprint is embedded as a point with one axis per segment, whose coordinate is that segment's popcount. Flipping
a bit moves the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints.

A single grid over all axes would have too many cells within range. Instead, axes are grouped round-robin, with one grid
for each way to exclude ``radius - 1`` groups. Two points in range either differ only in the groups that some grid
excludes, and so share a cell in it, or differ by one step in each of ``radius`` groups. In the latter case, they are in
adjacent cells of the grid that excludes all but the last of those groups. In each grid, a point is therefore assigned
to its own cell as a host, and also probes the cells one step lower on the later axes. Hosts are paired with every other
point assigned to their cell, and candidate pairs in range are verified by exact Hamming distance.

More groups give more but finer grids. The group count is chosen from the point count and never affects the result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from askframe.llm.arrays import (
    owners,
    concat_ranges,
    find_runs,
    slice_by_size,
    to_numpy,
)
from askframe.llm.components import connected_components
from askframe.session import shuffle_width
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

FINGERPRINT_BITS = 64
TILE_POINTS = 2048

_ASSIGNMENTS_PER_BLOCK = 1 << 19
_PAIR_BATCH_SIZE = 1 << 17
_SAMPLES_PER_TILE = 32
_REACH_GROWTH = 16

# Shuffling one cell assignment takes about as long as comparing this many pairs.
_PAIRS_PER_ASSIGNMENT = 60


class Probe(NamedTuple):
    """A cell lookup in a ``grid``, with bitmasks for its ``axes`` and the axis to ``step`` down (0 for a host)."""

    grid: int
    axes: int
    step: int


@dataclass(frozen=True)
class Embedding:
    """Maps fingerprints to points with one axis per ``segment_bits`` bits, for range search within ``radius``."""

    radius: int = 4
    segment_bits: int = 2

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8) or not 1 <= self.radius <= self.axes:
            raise ValueError(
                "Segments have 2, 4 or 8 bits, and the radius is from 1 to their number"
            )

    @property
    def axes(self) -> int:
        return FINGERPRINT_BITS // self.segment_bits

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode each segment as its popcount in unary, so that Manhattan distance is the popcount of an XOR."""
        points = np.zeros(len(fingerprints), np.uint64)
        for axis in range(self.axes):
            popcounts = np.bitwise_count(
                fingerprints.view(np.uint64) & self._mask(axis)
            ).astype(np.uint64)
            points |= ((1 << popcounts) - 1) << axis * self.segment_bits
        return points

    def probes(self, num_groups: int) -> Iterator[Probe]:
        """Yield the probes for every grid when the axes are split into ``num_groups`` groups."""
        for grid, excluded in enumerate(
            itertools.combinations(range(num_groups), self.radius - 1)
        ):
            grid_axes = [
                axis for axis in range(self.axes) if axis % num_groups not in excluded
            ]
            step_masks = [
                self._mask(axis)
                for axis in grid_axes
                if axis % num_groups > max(excluded, default=-1)
            ]
            yield from (
                Probe(grid, sum(map(self._mask, grid_axes)), step)
                for step in [0, *step_masks]
            )

    def cheapest_probes(self, num_points: int) -> list[Probe]:
        """Return the probes with the lowest estimated cost for ``num_points`` uniformly distributed fingerprints."""
        best = list(self.probes(self.radius))
        for num_groups in range(self.radius + 1, self.axes + 1):
            candidate = list(self.probes(num_groups))
            if self._work(candidate, num_points) >= self._work(best, num_points):
                break
            best = candidate
        return best

    def _work(self, probes: list[Probe], num_points: int) -> float:
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        collisions = (
            num_points * collision_prob ** (probe.axes.bit_count() / self.segment_bits)
            for probe in probes
        )
        return sum(collisions) / 2 + _PAIRS_PER_ASSIGNMENT * len(probes)

    def _mask(self, axis: int) -> int:
        return (1 << self.segment_bits) - 1 << axis * self.segment_bits


def connect_fingerprints(
    nodes: DataFrame, embedding: Embedding, tile_size: int = TILE_POINTS
) -> DataFrame:
    """Map distinct fingerprints in ``node`` to their component's minimum, ``root``, omitting the roots themselves.

    Cell sizes are not capped, and tasks return only spanning edges. Skewed cells are split into tiles that are first
    searched independently, which connects most of a dense cluster in linear time. Outliers (points outside the cell's
    largest component) are then compared with more tiles each round. Only those that stay unmatched need all tiles.
    """
    embed = arrow_udf(
        lambda node: pa.array(embedding.points(to_numpy(node)).view(np.int64)), "long"
    )
    points = snapshot(nodes.select("node", embed("node").alias("point")))
    num_points = points.count()
    probes = embedding.cheapest_probes(num_points)
    points = points.repartition(
        _estimate_block_count(points, num_points * len(probes)), "node"
    )

    skewed_cells = broadcast_if_small(
        snapshot(_find_skewed_cells(points, probes, tile_size))
    )
    assignments = _assign_to_cells(points, probes).join(skewed_cells, "cell", "left")
    group_key = xxhash64("cell", _tile_id(coalesce("tiles", lit(1)))).alias("meeting")
    roots = connected_components(
        _compare_candidate_groups(
            assignments.select(group_key, "is_host", "node"),
            num_points * len(probes),
            embedding,
        )
    )
    if skewed_cells.isEmpty():
        return roots

    searched_tiles, tile_limit = 0, _REACH_GROWTH
    while True:
        labelled = points.join(broadcast_if_small(roots), "node", "left")
        labelled = labelled.select(
            "node", "point", coalesce("root", "node").alias("label")
        )
        members = (
            _assign_to_cells(labelled, probes)
            .join(skewed_cells, "cell")
            .select("cell", "node", "label")
        )
        cells = _find_multi_component_cells(members, tile_size).filter(
            col("tiles") > searched_tiles
        )
        skewed_cells = broadcast_if_small(
            snapshot(cells.withColumn("reach", least("tiles", lit(tile_limit))))
        )
        num_groups, max_tiles = skewed_cells.agg(
            expr("sum(reach * stray_tiles)"), F.max("tiles")
        ).first()
        if num_groups:
            edges = _compare_candidate_groups(
                _stray_seats(members.join(skewed_cells, "cell")),
                2 * num_groups * tile_size,
                embedding,
            )
            roots = connected_components(roots.union(edges))
        if not num_groups or max_tiles <= tile_limit:
            return roots
        searched_tiles = tile_limit
        tile_limit = tile_limit * _REACH_GROWTH


def _assign_to_cells(points: DataFrame, probes: list[Probe]) -> DataFrame:
    """Explode each point into one row per probed ``cell``, flagging its own cells with ``is_host``."""
    grids, axes, steps = (
        lit(column.view(np.int64)) for column in np.array(probes, np.uint64).T.copy()
    )
    probed = points.select(
        "*", inline(arrays_zip(grids, axes, steps)).alias(*Probe._fields)
    )
    coord = col("point").bitwiseAND(col("step"))
    top_bit = coord.bitwiseAND(bitwise_not(shiftrightunsigned(coord, 1)))
    cell = xxhash64("grid", col("point").bitwiseAND(col("axes")).bitwiseXOR(top_bit))
    is_host = col("step") == 0
    return probed.filter(is_host | (coord != 0)).select(
        *points.columns, cell.alias("cell"), is_host.alias("is_host")
    )


def _find_skewed_cells(
    points: DataFrame, probes: list[Probe], tile_size: int
) -> DataFrame:
    """Find cells that need multiple ``tiles``. Sampling is sufficient because tiling only affects load balancing."""
    stride = max(tile_size // _SAMPLES_PER_TILE, 1)
    sample = _assign_to_cells(
        points.filter(pmod(xxhash64("node"), stride) == 0), probes
    )
    return (
        sample.groupBy("cell")
        .agg(ceil(count("*") * stride / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )


def _tile_id(num_tiles: Column | str) -> Column:
    return pmod(xxhash64("cell", "node"), num_tiles)


def _find_multi_component_cells(members: DataFrame, tile_size: int) -> DataFrame:
    """Return multi-component cells with their largest component (``main``) and their total and outlier tile counts."""
    component_sizes = members.groupBy("cell", "label").agg(count("*").alias("size"))
    cells = component_sizes.groupBy("cell").agg(
        F.max(struct("size", "label"))["label"].alias("main"),
        ceil(F.sum("size") / tile_size).alias("tiles"),
        ceil((F.sum("size") - F.max("size")) / tile_size).alias("stray_tiles"),
    )
    return cells.filter("stray_tiles > 0")


def _stray_seats(members: DataFrame) -> DataFrame:
    """Build candidate groups that pair each outlier tile, as hosts, with its cell's first ``reach`` member tiles."""

    def explode_tile_ids(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    hosts = members.filter("label <> main").withColumn(
        "other", explode_tile_ids("reach")
    )
    hosts = hosts.select(
        xxhash64("cell", _tile_id("stray_tiles"), "other"), lit(True), "node"
    )
    candidates = members.filter(_tile_id("tiles") < col("reach")).withColumn(
        "other", explode_tile_ids("stray_tiles")
    )
    candidates = candidates.select(
        xxhash64("cell", "other", _tile_id("tiles")), lit(False), "node"
    )
    return hosts.union(candidates).toDF("meeting", "is_host", "node")


def _estimate_block_count(df: DataFrame, num_assignments: int) -> int:
    return max(
        shuffle_width(df.sparkSession),
        math.ceil(num_assignments / _ASSIGNMENTS_PER_BLOCK),
    )


def _compare_candidate_groups(
    assignments: DataFrame, estimated_rows: int, embedding: Embedding
) -> DataFrame:
    """Compare fingerprints within each candidate group. Most groups are tiny, so they are batched into blocks."""
    blocks = assignments.groupBy(
        pmod("meeting", 4 * _estimate_block_count(assignments, estimated_rows))
    )
    return blocks.applyInArrow(
        lambda block: _find_spanning_links(block, embedding), "node long, root long"
    )


def _find_spanning_links(assignments: pa.Table, embedding: Embedding) -> pa.Table:
    """Connect matching fingerprints in each candidate group and link each non-root node to its component's minimum."""
    assignments = assignments.sort_by(
        [("meeting", "ascending"), ("is_host", "descending")]
    )
    nodes, node_indices = np.unique(to_numpy(assignments["node"]), return_inverse=True)
    points = embedding.points(nodes)[node_indices]
    fingerprints = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    starts, sizes = find_runs(to_numpy(assignments["meeting"]))
    pair_counts = (
        np.repeat(starts + sizes, sizes) - np.arange(len(assignments)) - 1
    ) * to_numpy(assignments["is_host"])
    for batch in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = owners(pair_counts[batch]) + batch.start
        right = concat_ranges(
            np.arange(batch.start, batch.stop) + 1, pair_counts[batch]
        )
        in_range = np.flatnonzero(
            np.bitwise_count(points[left] ^ points[right]) <= embedding.radius
        )
        left = node_indices[left[in_range]]
        right = node_indices[right[in_range]]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= embedding.radius
        )
        roots = _merge_components(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots < np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges ``(left, right)`` and return each node's updated root, its component's minimum."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
