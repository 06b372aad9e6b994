"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are split into sliding token windows and joined on the window hashes. Each window is hashed both as
a template and as literal tokens, because a change of case prevents name detection. Matching windows with the same
offset form an alignment, and alignments separated by a few inserted or deleted words are chained into one occurrence.
An occurrence has consistent slots if values that are equal in the item are also equal in the document, and distinct
names remain distinct.

A fixed-size Bloom filter of the benchmark windows lets tasks drop nearly all corpus windows before the join. It has no
false negatives, so a benchmark that saturates the filter only increases the size of the join.

Documents that contain the same benchmark windows at the same relative positions share a pattern and leak the same
items. Each pattern is aligned once, which avoids a join explosion on passages common to many documents and items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from askframe.llm.arrays import (
    matrix_to_list_array,
    lengths_to_offsets,
    slice_texts_by_bytes,
    to_numpy,
    window_hashes,
)
from askframe.llm.columns import use_small_batches, sanitize_utf8
from askframe.llm.templates import NAME, WORD, Tokens, tokenize
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

_WINDOW_SCHEMA = (
    "id long, length long, start long, hash long, kinds array<byte>, values array<long>"
)
_BLOOM_FILTER_BITS = 1 << 26
_BLOOM_FILTER_SHIFTS = (0, 32)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A document leaks an item if it contains ``min_verbatim`` consecutive tokens of the item, or if an occurrence with
    consistent slots covers at least ``min_coverage`` of it. Items shorter than ``window`` must match in full. Items
    with fewer than ``min_words`` tokens are too generic and never match. For the same reason, a template needs at
    least ``min_words`` non-placeholder tokens.
    """

    window: int = 8
    min_words: int = 4
    min_verbatim: int = 13
    min_coverage: float = 0.7

    def __post_init__(self):
        if not 1 <= self.min_words <= self.window <= self.min_verbatim:
            raise ValueError(
                "min_words, window and min_verbatim must be positive and in ascending order"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document leaks the benchmark item.

    Each input needs its id column and a ``text`` column. In the result, ``coverage`` is the fraction of the item's
    tokens in its best consistent occurrence, ``verbatim`` flags a long exact match, and ``changed_slots`` counts the
    numbers, names and units that differ.

    Null and empty texts never match, and rows with a null id are skipped. Duplicate rows count once. Texts are never
    truncated, and other columns are ignored. The result is empty if either input is empty.
    """
    doc_patterns, leaks = _find_leaks_by_pattern(docs, benchmark, config)
    return _join_on_pattern(doc_patterns, leaks)


def count_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``n_items`` and the maximum ``coverage`` per ``doc_id`` in ``find_leaks``, without building the pairs."""
    doc_patterns, leaks = _find_leaks_by_pattern(docs, benchmark, config)
    counts = leaks.groupBy("pattern").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    return _join_on_pattern(doc_patterns, counts)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows with a null id cannot be checked and are kept."""
    contaminated_ids = broadcast_if_small(
        snapshot(count_leaks(docs, benchmark, config).select("doc_id"))
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "anti"
    )


def _find_leaks_by_pattern(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``pattern`` of each ``doc_id`` containing a benchmark window, and the items leaked per pattern."""
    item_windows = snapshot(_extract_windows(benchmark, "item_id", config, None))
    candidates = _extract_windows(
        docs, "doc_id", config, _build_bloom_filter(item_windows)
    )
    doc_windows = snapshot(
        _with_patterns(
            candidates.join(
                broadcast_if_small(item_windows.select("hash")), "hash", "semi"
            )
        )
    )
    doc_patterns = (
        doc_windows.filter("start = 0").selectExpr("id AS doc_id", "pattern").distinct()
    )
    matches = (
        doc_windows.drop("id")
        .distinct()
        .alias("doc")
        .join(broadcast_if_small(item_windows.alias("item")), "hash")
    )

    pairs = (
        _chain_alignments(_compute_alignments(matches, config))
        .groupBy("pattern", "item_id")
        .agg(
            F.max("coverage").alias("coverage"),
            F.max("verbatim").alias("verbatim"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    return doc_patterns, pairs.filter(
        col("verbatim") | (col("coverage") >= config.min_coverage)
    )


def _with_patterns(windows: DataFrame) -> DataFrame:
    """Deduplicate each document's windows, make ``start`` relative to the first, and add a 128-bit hash of the set."""
    by_doc = Window.partitionBy("id")
    windows = windows.select("id", "start", "hash", "values").distinct()
    shifted = windows.withColumn("start", col("start") - F.min("start").over(by_doc))
    hash_parts = (
        bit_xor(xxhash64(lit(salt), "start", "hash", "values")).over(by_doc)
        for salt in range(2)
    )
    return shifted.withColumn("pattern", array(*hash_parts))


def _join_on_pattern(doc_patterns: DataFrame, pattern_results: DataFrame) -> DataFrame:
    return doc_patterns.join(
        broadcast_if_small(snapshot(pattern_results)), "pattern"
    ).drop("pattern")


def _extract_windows(
    df: DataFrame, id_col: str, config: MatchConfig, bloom_filter: Broadcast | None
) -> DataFrame:
    """Extract the corpus windows that pass ``bloom_filter``, or all benchmark windows if it is None."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                ids = batch["id"][chunk]
                tokens = tokenize(batch["text"][chunk])
                if bloom_filter is None:
                    yield from _iter_benchmark_windows(ids, tokens, config)
                else:
                    yield from _iter_candidate_windows(ids, tokens, *bloom_filter.value)

    use_small_batches(df.sparkSession)
    texts = df.filter(isnotnull(id_col)).select(
        col(id_col).cast("long").alias("id"), sanitize_utf8().alias("text")
    )
    return texts.mapInArrow(extract_partition, _WINDOW_SCHEMA)


def _iter_benchmark_windows(
    ids: pa.Array, tokens: Tokens, config: MatchConfig
) -> Iterator[pa.RecordBatch]:
    widths = np.minimum(np.bincount(tokens.text), config.window)[tokens.text]
    word_prefix_sums = lengths_to_offsets(tokens.kind == WORD)
    for width in range(config.min_words, config.window + 1):
        starts = _drop_cross_text_windows(
            tokens,
            np.flatnonzero(widths[: max(len(widths) - width + 1, 0)] == width),
            width,
        )
        yield _build_window_batch(
            ids, tokens, starts, width, window_hashes(tokens.value, width)
        )
        word_counts = word_prefix_sums[starts + width] - word_prefix_sums[starts]
        has_template = (config.min_words <= word_counts) & (word_counts < width)
        yield _build_window_batch(
            ids,
            tokens,
            starts[has_template],
            width,
            window_hashes(tokens.template(), width),
        )


def _iter_candidate_windows(
    ids: pa.Array, tokens: Tokens, widths: list[int], bloom_bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    template = tokens.template()
    for width in widths:
        literal = window_hashes(tokens.value, width)
        templated = window_hashes(template, width)
        for hashes, starts in (
            (literal, np.arange(len(literal))),
            (templated, np.flatnonzero(templated != literal)),
        ):
            for shift in _BLOOM_FILTER_SHIFTS:
                bit_indices = (
                    hashes[starts].view(np.int64) >> shift & _BLOOM_FILTER_BITS - 1
                )
                starts = starts[
                    bloom_bits[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
                ]
            yield _build_window_batch(
                ids,
                tokens,
                _drop_cross_text_windows(tokens, starts, width),
                width,
                hashes,
            )


def _drop_cross_text_windows(
    tokens: Tokens, starts: np.ndarray, width: int
) -> np.ndarray:
    return starts[tokens.text[starts] == tokens.text[starts + width - 1]]


def _build_window_batch(
    ids: pa.Array, tokens: Tokens, starts: np.ndarray, width: int, hashes: np.ndarray
) -> pa.RecordBatch:
    text_indices = tokens.text[starts]
    token_indices = starts[:, None] + np.arange(width)
    offsets = np.searchsorted(tokens.text, np.arange(len(ids) + 1))
    return pa.record_batch(
        {
            "id": ids.take(text_indices),
            "length": np.diff(offsets)[text_indices],
            "start": starts - offsets[text_indices],
            "hash": hashes[starts].view(np.int64),
            "kinds": matrix_to_list_array(tokens.kind[token_indices]),
            "values": matrix_to_list_array(tokens.value[token_indices].view(np.int64)),
        }
    )


def _build_bloom_filter(item_windows: DataFrame) -> Broadcast:
    """Broadcast the benchmark's window widths and a Bloom filter of its window hashes. The filter is always 8 MB."""
    bit_indices = (
        shiftright("hash", shift).bitwiseAND(_BLOOM_FILTER_BITS - 1)
        for shift in _BLOOM_FILTER_SHIFTS
    )
    set_bits = item_windows.select(explode(array(*bit_indices)).alias("bit"))
    mask = bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("mask")
    word_masks = (
        set_bits.groupBy(shiftright("bit", 6).alias("word")).agg(mask).toArrow()
    )
    bloom_bits = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_bits[to_numpy(word_masks["word"])] = to_numpy(word_masks["mask"])
    widths = item_windows.agg(collect_set(size("values"))).first()[0]
    return item_windows.sparkSession.sparkContext.broadcast((widths, bloom_bits))


def _compute_alignments(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Group matches by pattern, item and offset, returning the matched item ``tokens`` and a ``verbatim`` flag."""

    def build_token_pair(kind: Column, index: Column) -> Column:
        item_value = col("item.values")[index].alias("was")
        doc_value = col("doc.values")[index].alias("now")
        return struct(
            (col("item.start") + index).alias("position"),
            kind.alias("kind"),
            item_value,
            doc_value,
        )

    # Alignment size is bounded by the item's token count, however long or repetitive the document is.
    offset = (col("doc.start") - col("item.start")).alias("offset")
    aligned = matches.groupBy(
        "pattern", col("item.id").alias("item_id"), "item.length", offset
    )
    windows = collect_set(transform("item.kinds", build_token_pair))
    aligned = aligned.agg(sort_array(flatten(windows)).alias("tokens")).withColumn(
        "tokens",
        F.filter(
            "tokens", lambda token, index: ~token.eqNullSafe(get("tokens", index - 1))
        ),
    )
    with_unchanged = aligned.withColumn(
        "same",
        F.filter("tokens", lambda token: token["was"] == token["now"])["position"],
    )
    lookahead = least("length", lit(config.min_verbatim)).cast("int") - 1
    verbatim_starts = F.filter(
        "same",
        lambda position, index: get("same", index + lookahead) == position + lookahead,
    )
    return with_unchanged.withColumn("verbatim", size(verbatim_starts) > 0).drop("same")


def _chain_alignments(alignments: DataFrame) -> DataFrame:
    """Chain alignments whose offsets differ by at most half the item length, and check slot consistency per chain.

    Where alignments overlap within the item, as happens with repetitive items, the longest takes precedence.
    """

    def count_distinct(tokens: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(tokens, lambda token: xxhash64(*(token[f] for f in fields)))
            )
        )

    by_offset = Window.partitionBy("pattern", "item_id").orderBy("offset")
    flagged = alignments.withColumn(
        "is_apart", 2 * (col("offset") - lag("offset").over(by_offset)) > col("length")
    )
    chained = flagged.withColumns(
        {"chain": count_if("is_apart").over(by_offset), "size": size("tokens")}
    )
    chain_keys = ["pattern", "item_id", "length", "chain"]
    best_token = max_by(struct("kind", "was", "now"), struct("size", "offset")).alias(
        "token"
    )
    verbatim = F.max("verbatim").alias("verbatim")
    positions = (
        chained.select("*", inline("tokens"))
        .groupBy(*chain_keys, "position")
        .agg(best_token, verbatim)
    )

    slots = F.filter("tokens", lambda token: token["kind"] != WORD)
    names = F.filter("tokens", lambda token: token["kind"] == NAME)
    slots_consistent = count_distinct(slots, "was", "now") == count_distinct(
        slots, "was"
    )
    names_distinct = count_distinct(names, "now") == count_distinct(names, "was")
    return (
        positions.groupBy(*chain_keys)
        .agg(collect_list("token").alias("tokens"), verbatim)
        .withColumns(
            {
                "coverage": when(
                    slots_consistent & names_distinct, size("tokens") / col("length")
                ).otherwise(0.0),
                "changed_slots": size(
                    F.filter("tokens", lambda token: token["was"] != token["now"])
                ),
            }
        )
    )
