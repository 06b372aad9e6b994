"""Score texts with a corpus-wide n-gram language model, represented as a weighted backoff automaton.

The model contains every n-gram of every training text, so it is as large as the corpus and is never materialized in one
place. Each block of documents emits partial counts for its n-grams and receives their corpus-wide totals. From those it
builds only the states and arcs reachable by its own texts, and traverses them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from askframe.llm.arrays import owners, sum_segments, find_runs, to_numpy
from askframe.llm.backoff import START, Automaton, Ngrams, Smoothing
from askframe.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    DocumentBlocks,
    BlockRouter,
    get_block_id,
    unpack_packets,
)

# Bits that distinguish multi-word n-grams within the block that owns them. About one in ten million collides.
_FINGERPRINT_BITS = 44

_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"""


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    full_keys: bool = False,
) -> DataFrame:
    """Train on the documents that are not ``held_out`` (all of them by default) and score every document.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended. Each input row
    yields ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (the training
    token count), and the text's log10 probability under the unigram model (``base_score``) and the full model
    (``score``), the latter also as ``perplexity``. With ``full_keys``, multi-word n-grams keep their full hash as the
    shuffle key. This shuffles more data but makes ``score`` independent of the number of blocks.

    A null text is treated as empty and has only the end-of-text token. Rows where ``held_out`` is null are used for
    training. Duplicate rows are each counted and scored. With no training data, all tokens are out of vocabulary and
    scores are 0. Texts are never truncated, other columns are ignored, and an empty input gives an empty result.
    """
    is_held_out = coalesce(
        lit(None) if held_out is None else held_out, lit(False)
    ).alias("held_out")
    blocks = DocumentBlocks(
        docs.select(col("doc_id").cast("long"), "text", is_held_out), block_bytes
    )
    router = blocks.router
    dropped_bits = (
        1 if full_keys else max(64 - _FINGERPRINT_BITS - router.count.bit_length(), 1)
    )

    partial_counts = blocks.map(
        lambda block: _emit_partial_counts(block, router, smoothing, dropped_bits),
        PACKET_SCHEMA,
    )
    partial_counts = router.deliver(partial_counts).groupBy("block")
    totals = router.deliver(
        partial_counts.applyInArrow(
            lambda parcels: _aggregate_counts(parcels, router), PACKET_SCHEMA
        )
    )
    block_stats = partial_counts.applyInArrow(
        _count_tokens_and_types, "tokens long, types long"
    )
    corpus_stats = block_stats.agg(
        struct(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))
    )
    scores = blocks.map_with(
        totals.withColumn("corpus", corpus_stats.scalar()),
        lambda block, parcels: _score_block(
            block, parcels, router, smoothing, dropped_bits
        ),
        _SCORES_SCHEMA,
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _extract_ngrams(block: pa.Table, smoothing: Smoothing) -> Ngrams:
    return Ngrams(block["text"], ~to_numpy(block["held_out"]), smoothing.order)


def _compute_ngram_keys(ngrams: Ngrams, dropped_bits: int) -> np.ndarray:
    """Compute the shuffle key of each n-gram. Unigram hashes are not truncated, and only unigram keys are odd."""
    keys = ngrams.hash >> dropped_bits << dropped_bits
    unigrams = slice(START + 2, ngrams.levels[0].stop)
    keys[unigrams] = ngrams.hash[unigrams] | 1
    return keys


def _emit_partial_counts(
    block: pa.Table, router: BlockRouter, smoothing: Smoothing, dropped_bits: int
) -> pa.Table:
    ngrams = _extract_ngrams(block, smoothing)
    keys = _compute_ngram_keys(ngrams, dropped_bits)
    order = np.argsort(keys)
    keys = keys[order]
    counts = ngrams.count[order].astype(np.uint32)
    return router.pack(get_block_id(block), router.owner(keys), key=keys, count=counts)


def _aggregate_counts(parcels: pa.Table, router: BlockRouter) -> pa.Table:
    """Sum partial counts by key and return the totals to each sender. Input order is preserved, so keys are omitted."""
    partial_counts = unpack_packets(parcels)
    order = np.argsort(partial_counts["key"], kind="stable")
    starts, lengths = find_runs(partial_counts["key"][order])
    totals = np.empty(len(order), np.uint64)
    totals[order] = np.repeat(
        np.add.reduceat(partial_counts["count"][order], starts, dtype=np.uint64),
        lengths,
    )
    return router.pack(get_block_id(parcels), partial_counts["sender"], count=totals)


def _count_tokens_and_types(parcels: pa.Table) -> pa.Table:
    partial_counts = unpack_packets(parcels)
    is_known_unigram = (partial_counts["key"] & 1 == 1) & (partial_counts["count"] > 0)
    starts, _ = find_runs(np.sort(partial_counts["key"][is_known_unigram]))
    return pa.table(
        {
            "tokens": [int(partial_counts["count"][is_known_unigram].sum())],
            "types": [len(starts)],
        }
    )


def _unpack_corpus_counts(
    ngrams: Ngrams, parcels: pa.Table, dropped_bits: int
) -> np.ndarray:
    totals = unpack_packets(parcels)
    counts = np.empty(len(ngrams.hash), np.int64)
    counts[np.argsort(_compute_ngram_keys(ngrams, dropped_bits))] = totals["count"][
        np.argsort(totals["sender"], kind="stable")
    ]
    return counts


def _score_block(
    block: pa.Table,
    parcels: pa.Table,
    router: BlockRouter,
    smoothing: Smoothing,
    dropped_bits: int,
) -> pa.Table:
    ngrams = _extract_ngrams(block, smoothing)
    corpus_stats = parcels["corpus"][0].as_py()
    counts = _unpack_corpus_counts(ngrams, parcels, dropped_bits)
    automaton = Automaton(
        ngrams, counts, corpus_stats["tokens"], corpus_stats["types"], smoothing
    )
    tokens = ngrams.tokens
    lengths = np.diff(ngrams.offsets)
    is_scored = ngrams.tokens != START
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": lengths - 1,
            "n_known": sum_segments(
                (counts[tokens + 1] > 0) & is_scored, ngrams.offsets
            ),
            "train_tokens": np.full(len(block), corpus_stats["tokens"]),
            "base_score": np.bincount(
                owners(lengths), automaton.word_weight[tokens] * is_scored
            ),
            "score": automaton.score(tokens, ngrams.offsets),
        }
    )
