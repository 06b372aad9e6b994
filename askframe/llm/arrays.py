"""Vectorised NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive integers across the hash space.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Bytes of text converted to arrays at a time. The arrays use tens of times as much memory as the text.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: flattened word ``ids`` into ``distinct``, and the word ``counts`` per text."""

    ids: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings.cast(pa.large_binary()))),
        np.uint64,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``. Return each chunk's range index, start and length."""
    chunk_counts = -(-lengths // max_length)
    range_ids = owners(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * max_length
    return (
        range_ids,
        starts[range_ids] + chunk_offsets,
        np.minimum(lengths[range_ids] - chunk_offsets, max_length),
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Batch texts into slices of about ``max_bytes``. Individual texts are never split."""
    return slice_by_size(to_numpy(pc.binary_length(texts).fill_null(0)), max_bytes)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def get_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = _combine_chunks(texts.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte buffer and the length of each value."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(_combine_chunks(texts).fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    ids = to_numpy(encoded.indices)
    is_word = ids != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        ids[is_word],
        encoded.dictionary,
        sum_segments(is_word, to_numpy(token_lists.offsets)),
    )


def iter_word_ngrams(words: Sequence[bytes], width: int) -> Iterator[bytes]:
    """Yield each n-gram of ``width`` words, joined by spaces."""
    return map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
