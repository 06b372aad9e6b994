"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to its nearest
signed axis. Each table concatenates several such hashes, with the last using only as many axes as are needed to reach
the requested number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from askframe.llm.arrays import owners, concat_ranges

_ROUNDS = 3


@dataclass(frozen=True)
class Tables:
    """LSH tables with ``2 ** bits`` buckets each, for vectors at a distance of about ``radius`` from ``centre``."""

    count: int
    bits: int
    centre: np.ndarray
    radius: float
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector in each table."""
        unit_vectors = self._on_sphere(vectors)
        bucket_ids = np.zeros((len(vectors), self.count), np.int64)
        for table_id in range(self.count):
            for similarity in self._vertices(unit_vectors, table_id):
                bucket_ids[:, table_id] = bucket_ids[:, table_id] * similarity.shape[
                    1
                ] + similarity.argmax(axis=1)
        return bucket_ids

    def probes(self, vectors: np.ndarray, table_id: int, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets of a table most likely to contain each vector's neighbours, best first.

        A vertex's cost is its squared similarity gap to the nearest vertex, and a bucket's cost is the sum over its
        vertices. The i-th best prefix combined with the j-th best next vertex ranks no better than ``i * j``, so most
        combinations are pruned.
        """
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for similarity in self._vertices(self._on_sphere(vectors), table_id):
            vertices = np.argsort(-similarity, axis=1, kind="stable")
            vertex_costs = np.square(
                similarity.max(axis=1, keepdims=True)
                - np.take_along_axis(similarity, vertices, axis=1)
            )
            candidate_counts = np.minimum(
                num_probes // np.arange(1, costs.shape[1] + 1), vertices.shape[1]
            )
            prefix_ranks = owners(candidate_counts)
            vertex_ranks = concat_ranges(0, candidate_counts)
            buckets = (
                buckets[:, prefix_ranks] * vertices.shape[1] + vertices[:, vertex_ranks]
            )
            costs = costs[:, prefix_ranks] + vertex_costs[:, vertex_ranks]
            top_indices = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            buckets = np.take_along_axis(buckets, top_indices, axis=1)
            costs = np.take_along_axis(costs, top_indices, axis=1)
        return buckets

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors to unit columns by inverse stereographic projection, zero-padded to a power-of-two dimension.

        Unlike L2 normalisation, this separates vectors with the same direction but different magnitudes.
        """
        scaled = (vectors - self.centre).T / self.radius
        projection_factor = 2 / (np.square(scaled).sum(axis=0) + 1)
        unit_vectors = np.zeros(
            (1 << len(scaled).bit_length(), len(vectors)), np.float32
        )
        unit_vectors[: len(scaled)], unit_vectors[len(scaled)] = (
            scaled * projection_factor,
            1 - projection_factor,
        )
        return unit_vectors

    def _vertices(
        self, unit_vectors: np.ndarray, table_id: int
    ) -> Iterator[np.ndarray]:
        """Yield a vector-to-vertex similarity matrix for each polytope of a table."""
        rng = np.random.default_rng([self.seed, table_id])
        bits_per_hash = len(unit_vectors).bit_length()
        for remaining_bits in range(self.bits, 0, -bits_per_hash):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROUNDS, len(unit_vectors), 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[: 1 << min(remaining_bits, bits_per_hash) - 1].T
            yield np.concatenate([coordinates, -coordinates], axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthogonal Walsh-Hadamard transform of each column in ``n log n`` additions."""
    result = columns / np.float32(np.sqrt(len(columns)))
    stride = 1
    while stride < len(columns):
        pairs = result.reshape(len(columns) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result
