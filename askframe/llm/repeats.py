"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a substring of ``min_bytes`` within a document. Its anchor is its minimizer: the minimum hash among its
substrings of about half that length. Identical windows always share an anchor, and adjacent windows usually do.

1. Count the anchors in each block of documents. Most occur in only one document and need no further processing.
2. Assign each remaining anchor a logical partition (the ``home`` column): the segment of text where it first occurs.
   Consecutive windows are shuffled there as passages, so a duplicate is co-located with its original in a few records.
3. Build a suffix array over each shard's partitions. Suffixes that start with the same window are adjacent in it,
   which gives the earliest document containing each window.
4. In each block, remove the windows that first occur in another document.

Hashes only determine where bytes are compared and never affect the result. Partition sizes are bounded: a common anchor
gets its own partition, a hot anchor gets one per distinct window, and blocks deduplicate passages before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askframe.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_size,
    get_bytes_and_offsets,
    to_numpy,
)
from askframe.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    BlockRouter,
    get_block_id,
    unpack_packets,
)
from askframe.llm.induced_sorting import permuted_lcp, suffix_array

_MAX_SPAN_BYTES = 4096
_HASH_BATCH_SIZE = 1 << 16
_INDEX_BATCH_SIZE = 1 << 20

# A span of windows in a block: confirmed duplicates if ``source`` is null, otherwise identical to those at that offset.
_MATCH_SCHEMA = "block int, start long, windows long, source long"
_PASSAGE_SCHEMA = f"{_MATCH_SCHEMA}, shard int, home long, doc_id long, text binary"


@dataclass(frozen=True)
class PartitionConfig:
    """Block size and occurrence thresholds for common and hot anchors. These affect partitioning, never results."""

    block_bytes: int = BLOCK_BYTES
    common_above: int = 128
    hot_above: int = 16_384


class _WindowSpans(NamedTuple):
    """Spans of consecutive windows within documents, each with its routing key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def select(self, indexer: np.ndarray) -> _WindowSpans:
        return _WindowSpans(*(column[indexer] for column in self))


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove all bytes covered by a substring of ``min_bytes`` that also occurs in a document with a lower ``doc_id``.

    Texts are compared as UTF-8 bytes against the original input, before any removal. Returns one row per input row with
    ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as (start, stop) offsets, and the ``kept`` bytes. A removed
    range may split a multi-byte character.

    Null text is treated as empty. Duplicates within a document, or among rows with the same id, are retained. Rows with
    a null id are excluded from matching and keep all their bytes. Texts are never truncated, other columns are ignored,
    and empty input returns an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    blocks = DocumentBlocks(
        docs.select(col("doc_id").cast("long"), col("text").cast("binary")),
        config.block_bytes,
    )
    router = blocks.router

    anchor_counts = router.deliver(
        blocks.map(
            lambda rows: _count_anchors(_Block(rows, min_bytes), router), PACKET_SCHEMA
        )
    )
    assignments = router.deliver(
        anchor_counts.groupBy("block").applyInArrow(
            lambda rows: _assign_anchor_partitions(rows, router), PACKET_SCHEMA
        )
    )
    passages = blocks.map_with(
        assignments,
        lambda rows, packets: _extract_passages(
            _Block(rows, min_bytes), packets, router, config
        ),
        _PASSAGE_SCHEMA,
    )
    matches = passages.groupBy("shard").applyInArrow(
        lambda rows: _search_shard(rows, min_bytes), _MATCH_SCHEMA
    )
    return blocks.map_with(
        matches,
        lambda rows, block_matches: _remove_duplicate_bytes(
            _Block(rows, min_bytes), block_matches
        ),
        "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary",
    )


class _Block:
    """A block's texts concatenated into one byte array, ordered by document id with nulls last."""

    def __init__(self, rows: pa.Table, width: int):
        self.number = get_block_id(rows)
        self.width = width
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = get_bytes_and_offsets(rows["text"])
        self._ids = to_numpy(self.doc_ids.drop_null())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[self.row_at(positions)]

    def anchors(self, router: BlockRouter) -> _WindowSpans:
        """Group consecutive windows with the same anchor into spans, split at every multiple of ``_MAX_SPAN_BYTES``.

        An anchor's key combines its owner with 32 bits of its hash. The rare collisions only co-locate those anchors.
        """
        offsets = self.offsets[: len(self._ids) + 1]
        stops = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        anchors = _compute_minimizers(self.data, self.width)
        anchors[~_mask(offsets[:-1], stops, len(anchors))] = 0
        is_span_start = anchors != np.roll(anchors, 1)
        is_span_start[::_MAX_SPAN_BYTES] = True
        starts = np.flatnonzero(is_span_start)
        hashes = anchors[starts]
        keys = router.owner(hashes) << 32 | hashes.astype(np.uint32)
        return _WindowSpans(starts, np.diff(starts, append=len(anchors)), keys).select(
            hashes != 0
        )

    def texts(self, spans: _WindowSpans) -> pa.Array:
        lengths = spans.windows + self.width - 1
        chunks = [
            self.data[concat_ranges(spans.starts[batch], lengths[batch])]
            for batch in slice_by_size(lengths, _INDEX_BATCH_SIZE)
        ]
        return to_binary_array(np.concatenate([self.data[:0], *chunks]), lengths)


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor (always odd) of the window at each offset, or 0 where a full window does not fit."""
    anchors = np.zeros(len(data), np.uint64)
    n_words = max(width // 16, 1)
    n_candidates = width - 8 * n_words + 1
    for start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        batch = data[start : start + _HASH_BATCH_SIZE + width - 1]
        hashes = word_hashes = mix64(
            np.ndarray(len(batch) - 7, "<u8", batch, strides=(1,)).copy()
        )
        for word_idx in range(1, n_words):
            hashes = hashes[:-8] * GOLDEN_GAMMA + word_hashes[8 * word_idx :]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[start : start + len(hashes)] = hashes * GOLDEN_GAMMA | 1
    return anchors


def _count_anchors(block: _Block, router: BlockRouter) -> pa.Table:
    spans = block.anchors(router)
    order = np.argsort(spans.keys)
    group_starts, counts = find_runs(spans.keys[order])
    keys = spans.keys[order[group_starts]]
    doc_ids = block.id_at(spans.starts)[order]
    return router.pack(
        block.number,
        keys >> 32,
        key=keys.astype(np.uint32),
        count=counts.astype(np.uint32),
        in_several=(
            np.minimum.reduceat(doc_ids, group_starts)
            < np.maximum.reduceat(doc_ids, group_starts)
        ).astype(np.uint8),
        stretch=(
            np.minimum.reduceat(spans.starts[order], group_starts) // _MAX_SPAN_BYTES
        ).astype(np.uint32),
    )


def _assign_anchor_partitions(packets: pa.Table, router: BlockRouter) -> pa.Table:
    """Send the partition and total count of each anchor found in multiple documents back to its source blocks."""
    anchor_stats = unpack_packets(packets)
    order = np.argsort(anchor_stats["key"])
    group_starts, sender_counts = find_runs(anchor_stats["key"][order])
    is_shared = (sender_counts > 1) | (
        anchor_stats["in_several"][order[group_starts]] > 0
    )
    order, sender_counts = (
        order[np.repeat(is_shared, sender_counts)],
        sender_counts[is_shared],
    )
    shared_stats = {name: column[order] for name, column in anchor_stats.items()}
    group_starts = lengths_to_offsets(sender_counts)[:-1]
    segment_ids = (
        shared_stats["sender"].astype(np.uint64) << 32 | shared_stats["stretch"]
    )
    return router.pack(
        get_block_id(packets),
        shared_stats["sender"],
        key=shared_stats["key"],
        home=np.repeat(np.minimum.reduceat(segment_ids, group_starts), sender_counts),
        count=np.repeat(
            np.add.reduceat(shared_stats["count"], group_starts, dtype=np.uint64),
            sender_counts,
        ),
    )


def _extract_passages(
    block: _Block, packets: pa.Table, router: BlockRouter, config: PartitionConfig
) -> pa.Table:
    """Return the block's distinct passages keyed by partition, plus reference rows without text for duplicates."""
    regular_spans, hot_spans = _find_shared_spans(block, packets, router, config)
    hot_spans, _, hot_refs = _deduplicate_passages(block, hot_spans)
    starts = concat_ranges(hot_spans.starts, hot_spans.windows)
    hot_windows, window_texts, window_refs = _deduplicate_passages(
        block, _WindowSpans(starts, np.ones_like(starts), starts)
    )
    regular_spans, regular_texts, regular_refs = _deduplicate_passages(
        block, regular_spans
    )

    def build_passage_table(
        passages: _WindowSpans, partition_keys: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        routing_cols = {
            "shard": router.owner(partition_keys).astype(np.int32),
            "home": partition_keys.view(np.int64),
        }
        payload_cols = {"doc_id": block.id_at(passages.starts), "text": texts}
        return _build_match_table(
            block.number,
            passages.starts,
            passages.windows,
            None,
            **routing_cols,
            **payload_cols,
        )

    passage_tables = [
        build_passage_table(regular_spans, regular_spans.keys, regular_texts),
        build_passage_table(hot_windows, hash_strings(window_texts), window_texts),
    ]
    return pa.concat_tables(
        [*passage_tables, regular_refs, hot_refs, window_refs],
        promote_options="default",
    )


def _find_shared_spans(
    block: _Block, packets: pa.Table, router: BlockRouter, config: PartitionConfig
) -> tuple[_WindowSpans, ...]:
    """Return the (regular, hot) spans with shared anchors, merging adjacent regular spans in the same partition."""
    spans = block.anchors(router)
    assignments = unpack_packets(packets)
    if not assignments:
        return spans.select(slice(0)), spans.select(slice(0))
    shared_keys = pd.Index(
        assignments["sender"].astype(np.uint64) << 32 | assignments["key"]
    )
    assignment_idx = shared_keys.get_indexer(spans.keys)
    spans = spans.select(assignment_idx >= 0)
    assignment_idx = assignment_idx[assignment_idx >= 0]
    is_common = assignments["count"][assignment_idx] > config.common_above
    is_hot = assignments["count"][assignment_idx] > config.hot_above

    partition_keys = mix64(
        np.where(is_common, spans.keys, assignments["home"][assignment_idx])
    )
    starts, windows, partition_keys = spans._replace(keys=partition_keys).select(
        ~is_hot
    )
    extends_previous = (
        (starts == np.roll(starts + windows, 1))
        & (partition_keys == np.roll(partition_keys, 1))
        & (starts % _MAX_SPAN_BYTES > 0)
    )
    group_starts = np.flatnonzero(~extends_previous)
    return _WindowSpans(
        starts[group_starts],
        np.add.reduceat(windows, group_starts),
        partition_keys[group_starts],
    ), spans.select(is_hot)


def _deduplicate_passages(
    block: _Block, passages: _WindowSpans
) -> tuple[_WindowSpans, pa.Array, pa.Table]:
    """Return each distinct passage's first occurrence and text, plus match rows pointing its duplicates to it."""
    encoded = block.texts(passages).dictionary_encode()
    codes = to_numpy(encoded.indices)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    originals = passages.select(is_first)
    duplicates = passages.select(~is_first)
    shard = np.full(len(duplicates.starts), block.number, np.int32)
    references = _build_match_table(
        block.number,
        duplicates.starts,
        duplicates.windows,
        originals.starts[codes[~is_first]],
        shard=shard,
    )
    return originals, encoded.dictionary, references


def _search_shard(rows: pa.Table, width: int) -> pa.Table:
    """Find duplicate windows in a shard, in batches of partitions. Reference rows pass through to their block."""
    references = rows.filter(rows["text"].is_null()).select(
        ["block", "start", "windows", "source"]
    )
    passages = rows.filter(rows["text"].is_valid()).sort_by("home")
    partition_starts, counts = find_runs(to_numpy(passages["home"]))
    sizes = np.add.reduceat(to_numpy(passages["windows"]) + width, partition_starts)
    offsets = lengths_to_offsets(counts)
    batches = (
        passages[offsets[partitions.start] : offsets[partitions.stop]]
        for partitions in slice_by_size(sizes, _INDEX_BATCH_SIZE)
    )
    return pa.concat_tables(
        [references, *(_find_duplicate_windows(batch, width) for batch in batches)]
    )


def _find_duplicate_windows(passages: pa.Table, width: int) -> pa.Table:
    """Return spans of windows that also occur in an earlier document's passage. Identical passages are indexed once."""
    encoded = passages["text"].combine_chunks().dictionary_encode()
    codes = to_numpy(encoded.indices)
    doc_ids = to_numpy(passages["doc_id"])
    windows = to_numpy(passages["windows"])
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    passage_min_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(passage_min_ids, codes, doc_ids)
    is_window = _mask(offsets[:-1], offsets[1:] - width + 1, len(data))
    window_min_ids = np.where(
        is_window, np.repeat(passage_min_ids, np.diff(offsets)), doc_ids.max()
    )

    suffixes = suffix_array(data)
    group_starts = np.flatnonzero((permuted_lcp(data, suffixes) < width)[suffixes])
    window_min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(window_min_ids[suffixes], group_starts),
        np.diff(group_starts, append=len(data)),
    )

    # Append a False sentinel to each passage so that a run of duplicates cannot extend into the next passage.
    flag_offsets = lengths_to_offsets(windows + 1)
    is_duplicate = window_min_ids[
        concat_ranges(offsets[codes], windows + 1)
    ] < np.repeat(doc_ids, windows + 1)
    is_duplicate[flag_offsets[1:] - 1] = False
    starts, stops = _find_true_runs(is_duplicate)
    passage_idx = np.searchsorted(flag_offsets, starts, "right") - 1
    starts_in_block = (
        to_numpy(passages["start"])[passage_idx] + starts - flag_offsets[passage_idx]
    )
    return _build_match_table(
        to_numpy(passages["block"])[passage_idx], starts_in_block, stops - starts, None
    )


def _remove_duplicate_bytes(block: _Block, matches: pa.Table) -> pa.Table:
    starts, stops = _find_true_runs(_flag_duplicate_windows(block, matches))
    stops = stops + block.width - 1
    rows = block.row_at(starts)
    is_range_start = (starts > np.roll(stops, 1)) | (np.diff(rows, prepend=-1) > 0)
    starts = starts[is_range_start]
    stops = stops[np.roll(is_range_start, -1)]
    rows = rows[is_range_start]

    sizes = np.diff(block.offsets)
    removed_ranges = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], stops - block.offsets[rows]], ["start", "stop"]
    )
    output_sizes = sizes - np.bincount(rows, stops - starts, len(sizes)).astype(
        np.int64
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "removed": to_list_array(
                removed_ranges, np.bincount(rows, minlength=len(sizes))
            ),
            "kept": to_binary_array(
                block.data[~_mask(starts, stops, len(block.data))], output_sizes
            ),
        }
    )


def _flag_duplicate_windows(block: _Block, matches: pa.Table) -> np.ndarray:
    """Return a mask of the block offsets whose window also occurs in an earlier document."""
    starts, windows, sources = (
        to_numpy(matches[name].fill_null(-1)) for name in ("start", "windows", "source")
    )
    is_confirmed = (sources < 0) | (
        block.id_at(starts) > block.id_at(np.maximum(sources, 0))
    )
    is_duplicate = np.zeros(len(block.data), bool)
    is_duplicate[concat_ranges(starts[is_confirmed], windows[is_confirmed])] = True
    ref_offsets, source_offsets = (
        concat_ranges(offsets[~is_confirmed], windows[~is_confirmed])
        for offsets in (starts, sources)
    )
    # References can be two levels deep: a hot passage may point to one whose windows are themselves references.
    for _ in range(2):
        is_duplicate[ref_offsets] = is_duplicate[source_offsets]
    return is_duplicate


def _build_match_table(
    block_ids: np.ndarray | int,
    starts: np.ndarray,
    windows: np.ndarray,
    sources: np.ndarray | None,
    **extra_cols,
) -> pa.Table:
    source = pa.nulls(len(starts), pa.int64()) if sources is None else sources
    block = np.full(len(starts), block_ids, np.int32)
    return pa.table(
        {
            "block": block,
            "start": starts,
            "windows": windows,
            "source": source,
            **extra_cols,
        }
    )


def _mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within the given sorted, disjoint ranges."""
    boundaries = np.concatenate(
        [[0], np.stack([starts, stops], axis=1).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
