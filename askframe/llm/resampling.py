"""Sample documents that resemble a target dataset, using importance resampling on hashed n-grams (Xie et al., 2023).

The first pass counts features per hash bucket, using one array per task. The second pass computes each document's
importance weight from the log ratios of target to corpus frequencies. Taking the top weights after adding Gumbel noise
samples without replacement, in proportion to importance. Text is never shuffled.

Log values are stored as integer thousandths, so sums are exact in any order and scores can be radix sorted.
"""

from __future__ import annotations

import itertools
import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from askframe.llm.arrays import to_numpy, iter_word_ngrams
from askframe.llm.columns import use_small_batches
from askframe.llm.radix_sort import radix_ranks
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

MAX_BUCKETS = 1 << 22
_UNITS_PER_NAT = 1000

# Translation table that maps every non-alphanumeric ASCII byte to a space.
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of length 1 to ``max_words``, hashed into ``buckets`` with CRC-32.

    Words consist of ASCII letters (lowercased), digits and any non-ASCII characters.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"A feature needs at least one word, and there are 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Return the text's word count and the bucket index of each of its n-grams."""
        words = (text or b"").lower().translate(_TO_SPACES).split()
        ngrams = itertools.chain(
            words, *(iter_word_ngrams(words, n) for n in range(2, self.max_words + 1))
        )
        return len(words), np.fromiter(map(zlib.crc32, ngrams), np.int64) % self.buckets


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words``, rounding the sample size down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("The percentage must be from 0 to 100")


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and ``rank`` (null if not sampled).

    ``target`` only needs a ``text`` column. Rows are ranked by descending score, with ties broken by ascending id. Null
    and empty texts have no features and a weight of 0. Duplicate rows are counted separately and get consecutive ranks,
    up to the sample size. Rows with a null id are counted and weighted, but have no score and are never sampled. An
    empty target is treated as a uniform distribution over buckets. Texts are never truncated, other columns are
    ignored, and empty input returns an empty result.
    """
    use_small_batches(docs.sparkSession)
    log_ratios = compute_log_ratios(
        count_features(docs, features), count_features(target, features)
    )
    weighted = docs.select(
        col("doc_id").cast("long"),
        _compute_importance_weight(features, log_ratios).alias("found"),
    )
    scored = snapshot(
        weighted.select("doc_id", "found.*").withColumn(
            "score", col("weight") + _gumbel_noise(config.seed)
        )
    )

    is_candidate = (col("n_words") >= config.min_words) & isnotnull("score")
    ranked = radix_ranks(
        scored.filter(is_candidate), [bitwise_not("score"), col("doc_id")]
    )
    sample_ranks = ranked.withColumn(
        "rank", when(col("rank") <= ranked.count() * config.percent // 100, col("rank"))
    )
    return sample_ranks.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    ).drop("n_words")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Filter ``docs`` to the rows whose id is sampled by ``rank_by_importance``."""
    ranks = rank_by_importance(docs, target, features, config)
    sampled_ids = broadcast_if_small(
        snapshot(ranks.filter(isnotnull("rank")).select("doc_id"))
    )
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"], "semi")


def count_features(docs: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count the features in each hash bucket across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, features.of(text.as_py())[1], 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(col("text").cast("binary")).mapInArrow(
        count_partition, "bucket long, features long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[to_numpy(totals["bucket"])] = to_numpy(totals["features"])
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return the fixed-point log ratio of target to corpus frequency for each bucket, with add-one smoothing."""
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    return np.array(
        [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def _compute_importance_weight(
    features: NgramFeatures, log_ratios: np.ndarray
) -> Column:
    field_names = ("n_words", "n_features", "weight")

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def compute_weights(texts: pa.Array) -> pa.Array:
        stats = np.empty((len(field_names), len(texts)), np.int64)
        for row_idx, text in enumerate(texts):
            n_words, buckets = features.of(text.as_py())
            stats[:, row_idx] = n_words, len(buckets), log_ratios[buckets].sum()
        return pa.StructArray.from_arrays(list(stats), field_names)

    return compute_weights(col("text").cast("binary"))


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise derived from the first 32 bits of the SHA-256 of the seed and ``doc_id``."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))
