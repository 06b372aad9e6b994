"""Measure how closely a text's spelling matches a set of reference texts.

The score is the fraction of a text's byte 4-grams, within words or at word boundaries, that occur in multiple reference
texts. Unlike a classifier, which must pick one of its languages, this can reject text in an unknown language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, shiftright

from askframe.llm.arrays import to_numpy

_NGRAM_BYTES = 4
_HASH_BITS = 23
_MIN_TEXTS = 2

# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
)


@dataclass(frozen=True)
class NgramBitset:
    """A bitset indexed by n-gram hash. It takes 1 MB regardless of the number of reference texts."""

    bits: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> NgramBitset:
        """Build the bitset from a single binary column of distinct texts, excluding n-grams found in only one text."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(1 << _HASH_BITS, np.int8)
            for batch in batches:
                for text in batch[0]:
                    hashes = _hash_ngrams(text.as_py())
                    doc_freqs[hashes] = np.minimum(doc_freqs[hashes] + 1, _MIN_TEXTS)
            yield pa.record_batch(
                {"slot": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
            )

        slot_counts = (
            texts.mapInArrow(count_doc_freqs, "slot long, texts byte")
            .groupBy("slot")
            .agg(F.sum("texts").alias("texts"))
        )
        mask = bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("mask")
        frequent_slots = slot_counts.filter(col("texts") >= _MIN_TEXTS)
        word_masks = (
            frequent_slots.groupBy(shiftright("slot", 6).alias("word"))
            .agg(mask)
            .toArrow()
        )
        bits = np.zeros(1 << _HASH_BITS - 6, "<i8")
        bits[to_numpy(word_masks["word"])] = to_numpy(word_masks["mask"])
        return cls(bits.view(np.uint8))

    def share(self, text: bytes) -> float:
        """Return the fraction of the text's n-grams found in the bitset, or 1 if the text has no n-grams."""
        hashes = _hash_ngrams(text)
        return (
            np.count_nonzero(self.bits.take(hashes >> 3) >> (hashes & 7) & 1)
            / len(hashes)
            if len(hashes)
            else 1.0
        )


def _hash_ngrams(text: bytes) -> np.ndarray:
    letters = (b"\0" + text.translate(_LETTERS_ONLY) + b"\0").ljust(_NGRAM_BYTES, b"\0")
    ngrams = np.ndarray(
        len(letters) - _NGRAM_BYTES + 1, "<u4", letters, strides=[1]
    ).copy()
    is_letter = np.frombuffer(letters, np.uint8) != 0
    return (
        ngrams[is_letter[1:-2] & is_letter[2:-1]] * np.uint32(_HASH_MULTIPLIER)
        >> 32 - _HASH_BITS
    )
