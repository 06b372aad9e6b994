"""Multisets of word shingles and their BagMinHash signatures (Ertl, 2018).

Weights are discretised into unit levels. Each level of each element is a Poisson process whose points are assigned to
random signature components. A component stores the minimum arrival time over the levels covered by the bag's weights.
Two bags match on a component if and only if the earliest point of their union lies in their intersection, so the match
probability equals their weighted Jaccard similarity.

To avoid visiting every level, one process represents a range of levels and is bisected only while its next point could
still update the signature. The initial ranges are (0, 1], (1, 2], (2, 4] and so on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from askframe.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_words,
    window_hashes,
)


class Bags(NamedTuple):
    """Flattened multisets: distinct ``elements``, their counts (``weights``) and the number per bag (``sizes``)."""

    sizes: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


class _PoissonProcesses(NamedTuple):
    """Poisson processes over the levels (low, high] of weighted elements, each with its next arrival ``time``."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def select(self, indexer: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*(column[indexer] for column in self))


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build a bag of case-insensitive ``width``-word shingle hashes per text. Fewer words form a single shingle."""
    words = split_words(texts)
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(
        pc.utf8_lower(words.distinct)
    )[words.ids]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    text_ids = owners(counts)

    element_ids, _ = pd.factorize(shingles + text_ids.astype(np.uint64) * GOLDEN_GAMMA)
    is_first = np.diff(np.maximum.accumulate(element_ids), prepend=-1) > 0
    return Bags(
        np.bincount(text_ids[is_first], minlength=len(counts)),
        shingles[is_first],
        np.bincount(element_ids),
    )


def compute_signatures(bags: Bags, size: int, seed: int = 0) -> np.ndarray:
    """Return one signature of ``size`` components per bag. Every component of an empty bag is infinite."""
    signatures = np.full((len(bags.sizes), size), np.inf)
    max_times = np.full(len(bags.sizes), np.inf)
    pending = _init_root_processes(bags, seed)
    bag, state, time, *_ = pending.select(slice(0))
    while len(bag) or len(pending.bag):
        is_leaf = pending.high - pending.low == 1
        bag, state, time = (
            np.concatenate([old, new[is_leaf]])
            for old, new in zip((bag, state, time), pending)
        )
        state += GOLDEN_GAMMA
        random_bits = mix64(state)
        np.minimum.at(
            signatures.ravel(),
            bag * size + ((random_bits & 0xFFFFFF) * size >> 24).view(np.int64),
            time,
        )
        time += _sample_waiting_time(random_bits)

        active_bags = np.flatnonzero(np.bincount(bag))
        max_times[active_bags] = signatures[active_bags].max(axis=1)
        active_leaves = np.flatnonzero(time < max_times[bag])
        bag, state, time = bag[active_leaves], state[active_leaves], time[active_leaves]
        pending = (
            _split_processes(
                pending.select(~is_leaf & (pending.time < max_times[pending.bag]))
            )
            if len(pending.bag)
            else pending
        )
    return signatures


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeded with the band index."""
    bands = signatures.view(np.uint64).reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    hashes = np.arange(num_bands, dtype=np.uint64)
    for component in np.moveaxis(bands, 2, 0):
        hashes = mix64(hashes * GOLDEN_GAMMA + component)
    return hashes.view(np.int64)


def _sample_waiting_time(random_bits: np.ndarray) -> np.ndarray:
    """Sample the inter-arrival time of a rate-1 Poisson process from the high 40 bits of a random number."""
    return -np.log(((random_bits >> 24) + 0.5) * 2.0**-40)


def _init_root_processes(bags: Bags, seed: int) -> _PoissonProcesses:
    _, exponents = np.frexp(bags.weights - 1)
    element_ids = owners(exponents + 1)
    high = 1 << concat_ranges(0, exponents + 1)
    state = mix64(
        bags.elements[element_ids]
        + (high + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
    )
    time = _sample_waiting_time(state) / (high - high // 2)
    return _PoissonProcesses(
        owners(bags.sizes)[element_ids],
        state,
        time,
        bags.weights[element_ids],
        high // 2,
        high,
    )


def _split_processes(parent: _PoissonProcesses) -> _PoissonProcesses:
    """Bisect each process. A randomly chosen half inherits the current point, and the other samples a later one.

    Random draws never depend on the weight, which only determines whether a half is kept.
    """
    midpoint = (parent.low + parent.high) // 2
    random_bits = mix64(parent.state + GOLDEN_GAMMA)
    delay = _sample_waiting_time(random_bits) / (midpoint - parent.low)
    in_upper = random_bits & 1 == 1
    lower = parent._replace(
        state=mix64(random_bits + 1), time=parent.time + delay * in_upper, high=midpoint
    )
    upper = parent._replace(
        state=mix64(random_bits + 2), time=parent.time + delay * ~in_upper, low=midpoint
    )
    return _PoissonProcesses(
        *map(np.concatenate, zip(lower, upper.select(midpoint < parent.weight)))
    )
