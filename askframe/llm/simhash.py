"""Near-duplicate detection with SimHash (Charikar, 2002): a fingerprint is the bitwise majority of shingle hashes."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from askframe.llm.arrays import iter_word_ngrams
from askframe.llm.columns import use_small_batches
from askframe.llm.popcount_grid import (
    FINGERPRINT_BITS,
    TILE_POINTS,
    Embedding,
    connect_fingerprints,
)
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

SHINGLE_WORDS = 4
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash as a signed integer. A bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = iter_word_ngrams(words, min(shingle_words, len(words)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a column with the ``fingerprint`` of each text, or 0 for nulls."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    embedding: Embedding = Embedding(),
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most the embedding's radius. They are deduplicated before
    the search. Null, empty and blank texts have fingerprint 0, which is matched like any other. Matching depends only
    on text, so duplicate rows get the same result and sharing an id does not connect rows. Rows with a null id are also
    matched; their ``component_id`` is null if every id in the component is null. Texts are never truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    use_small_batches(docs.sparkSession)
    fingerprinted = snapshot(
        docs.select(
            col("doc_id").cast("long"), simhash("text", shingle_words).alias("node")
        )
    )
    nodes = snapshot(
        fingerprinted.groupBy("node").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    roots = broadcast_if_small(connect_fingerprints(nodes, embedding, tile_points))

    labelled = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = labelled.groupBy("root").agg(
        F.min("first").alias("least"), F.sum("rows").alias("size")
    )
    duplicate_components = broadcast_if_small(snapshot(components.filter("size > 1")))
    component_ids = broadcast_if_small(
        snapshot(labelled.join(duplicate_components, "root").select("node", "least"))
    )
    return fingerprinted.join(component_ids, "node", "left").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("least", "doc_id").alias("component_id"),
    )
