"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted longest common prefix arrays."""

from __future__ import annotations

import numpy as np

from askframe.llm.arrays import lengths_to_offsets, sum_segments, concat_ranges

_PENDING = -1
_MIN_LOOKAHEAD = 256


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data + np.uint16(1), np.uint16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the preceding suffix in sorted order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values are computed by comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_irreducible = (
        (np.roll(data, 1) != data[predecessors - 1])
        | (predecessors == 0)
        | (predecessors == size)
    )
    is_irreducible[:1] = True
    is_irreducible[1:] |= predecessors[:-1] == size
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[positions] = positions + _common_prefix_lengths(
        data, positions, predecessors[positions]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    A suffix is S-type if it sorts before the next suffix, and L-type otherwise. An S-type suffix preceded by an L-type
    one is leftmost S-type (LMS). Inducing from the LMS suffixes in any order sorts the LMS substrings. Replacing these
    with their ranks gives a reduced text of at most half the length, whose suffix array gives the sorted order of the
    LMS suffixes. All other suffixes are induced from that order.
    """
    if len(text) == 1:
        return np.zeros(1, np.intp)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = is_s_type & np.append(False, ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    order = _induced_sort(text, is_s_type, lms_starts)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = _rank_substrings(
        text,
        lms_starts[lms_order],
        np.diff(lms_starts, append=len(text) - 1)[lms_order] + 1,
    )
    if ranks[-1] < len(lms_starts) - 1:
        reduced_text = np.empty(len(lms_starts), np.min_scalar_type(ranks[-1]))
        reduced_text[lms_order] = ranks
        lms_order = _sort_suffixes(reduced_text)
    return _induced_sort(text, is_s_type, lms_starts[lms_order])


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring. The substrings must already be sorted."""
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    mismatches = (
        text[concat_ranges(starts[same_length], lengths[same_length])]
        != text[concat_ranges(starts[same_length + 1], lengths[same_length])]
    )
    is_new_rank = np.ones(len(starts) - 1, bool)
    is_new_rank[same_length] = (
        sum_segments(mismatches, lengths_to_offsets(lengths[same_length])) > 0
    )
    return lengths_to_offsets(is_new_rank)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce L-type suffixes left to right and S-type right to left."""
    bucket_offsets = lengths_to_offsets(np.bincount(text))
    heads = bucket_offsets[:-1]
    alphabet_size = len(bucket_offsets) - 1
    l_counts = np.bincount(text[~is_s_type], minlength=alphabet_size)
    is_l_slot = np.repeat(
        np.tile([True, False], alphabet_size),
        np.stack([l_counts, np.diff(bucket_offsets) - l_counts], 1).ravel(),
    )

    # Suffix 0 induces nothing, so it is a safe placeholder for the slots that the first pass must skip.
    order = np.where(is_l_slot, _PENDING, 0)
    _append_to_buckets(
        order,
        bucket_offsets[1:] - np.bincount(text[lms_starts], minlength=alphabet_size),
        lms_starts,
        text,
    )
    _induction_pass(order, heads.copy(), np.append(False, ~is_s_type[:-1]), text)
    order[1:][~is_l_slot[1:]] = _PENDING
    _induction_pass(
        order[::-1],
        len(text) - bucket_offsets[1:],
        np.append(False, is_s_type[:-1]),
        text,
    )
    return order


def _induction_pass(
    order: np.ndarray, heads: np.ndarray, should_induce: np.ndarray, text: np.ndarray
) -> None:
    """Scan ``order`` once, appending suffix ``i - 1`` to its bucket for each suffix ``i`` set in ``should_induce``.

    All entries before the next pending one are final, so they are processed as a batch.
    """
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(order):
        window = order[cursor : cursor + lookahead]
        min_index = window.argmin()
        batch = window[:min_index] if window[min_index] == _PENDING else window
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch) + _MIN_LOOKAHEAD
        _append_to_buckets(order, heads, batch[should_induce[batch]] - 1, text)


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, text: np.ndarray
) -> None:
    """Append each suffix to the bucket for its first symbol, preserving input order."""
    symbols = text[suffixes]
    by_symbol = symbols.argsort(kind="stable")
    symbols = symbols[by_symbol].astype(np.intp)
    slots = heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    order[slots] = suffixes[by_symbol]
    heads[symbols] = slots + 1


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing 8-byte words in chunks that double in size."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    ).copy()
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths, active_pairs, bytes_compared, chunk_words = (
        max_lengths.copy(),
        np.arange(len(left_starts)),
        0,
        1,
    )
    while len(active_pairs):
        offsets = bytes_compared + 8 * np.arange(chunk_words)
        left, right = (
            words.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        differences = left ^ right
        first_mismatch = (differences != 0).argmax(axis=1)
        diff_bits = differences[np.arange(len(first_mismatch)), first_mismatch]
        has_mismatch = diff_bits != 0
        lengths[active_pairs[has_mismatch]] = (
            offsets[first_mismatch]
            + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        )[has_mismatch]
        bytes_compared = bytes_compared + 8 * chunk_words
        chunk_words = 2 * chunk_words
        active_pairs = active_pairs[
            ~has_mismatch & (max_lengths[active_pairs] > bytes_compared)
        ]
    return np.minimum(lengths, max_lengths)
