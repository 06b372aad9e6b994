"""N-gram extraction and a weighted backoff automaton for scoring texts (Allauzen, Mohri and Roark, 2003).

Each n-gram seen in training is an arc from the state of its context. Each state has a failure arc, taken when it has no
arc for a word, to the state of its context without the first word. The root has an arc for every word.

Probabilities use Witten-Bell style interpolation: a context seen ``c`` times reserves ``novelty(c)`` pseudo-counts,
which follow the lower-order distribution. At the root, additive smoothing gives an extra 0.5 to every known token and
to one unknown token, so every state's probabilities sum to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from askframe.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    split_ranges,
)

ROOT = 0
START, END = 0, 1

# The start and end markers are hashed as whitespace, which cannot occur in a word.
_BOUNDARY_MARKERS = ("\t", "\n")
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """The maximum n-gram order and the Heaps' law parameters that estimate how many new words follow a context."""

    order: int = 3
    novelty_scale: float = 4.0
    novelty_power: float = 0.75

    def __post_init__(self):
        if self.order < 1 or self.novelty_scale <= 0:
            raise ValueError("The order and the scale of novelty must be positive")

    def novelty(self, counts: np.ndarray) -> np.ndarray:
        return self.novelty_scale * np.maximum(counts, 1) ** self.novelty_power


class Ngrams:
    """The distinct n-grams of a batch of texts, and its ``tokens`` (with boundary markers) delimited by ``offsets``.

    N-gram IDs are assigned by length, starting with the empty n-gram. ``levels`` holds the ID range of each length from
    1. Each n-gram has a ``context`` (all but its last ``word``), a ``suffix`` (all but its first), a ``hash``, and a
    ``count`` over the training texts in the batch. The unigram for word ``w`` has ID ``w + 1``.
    """

    def __init__(self, texts: pa.ChunkedArray, is_training: np.ndarray, order: int):
        words = split_words(pc.ascii_lower(texts))
        word_hashes = np.concatenate(
            [hash_strings(pa.array(_BOUNDARY_MARKERS)), hash_strings(words.distinct)]
        )
        self.vocabulary = len(word_hashes)
        lengths = words.counts + len(_BOUNDARY_MARKERS)
        self.offsets = lengths_to_offsets(lengths)
        self.tokens = np.full(self.offsets[-1], END, np.int32)
        self.tokens[self.offsets[:-1]] = START
        self.tokens[concat_ranges(self.offsets[:-1] + 1, words.counts)] = (
            words.ids + len(_BOUNDARY_MARKERS)
        )

        self.levels: list[slice] = []
        self.context, self.word, self.suffix, self.count = (
            np.zeros(1, np.int32) for _ in range(4)
        )
        self.hash = np.zeros(1, np.uint64)
        is_counted = np.repeat(is_training, lengths)
        text_positions = concat_ranges(0, lengths).astype(np.int32)
        ngram_ending_at = np.full(len(self.tokens), ROOT)
        for context_length in range(order):
            indices = np.flatnonzero(text_positions >= context_length)
            arcs = ngram_ending_at[indices - 1] * self.vocabulary + self.tokens[indices]
            ids, distinct = (
                pd.factorize(arcs)
                if context_length
                else (arcs, np.arange(self.vocabulary))
            )
            suffix = np.zeros(len(distinct), np.int32)
            suffix[ids] = ngram_ending_at[indices]
            ngram_ending_at[indices] = ids + len(self.hash)
            self._add_level(
                distinct,
                suffix,
                np.bincount(ids[is_counted[indices]], minlength=len(distinct)),
                word_hashes,
            )

    def _add_level(
        self,
        arcs: np.ndarray,
        suffix: np.ndarray,
        count: np.ndarray,
        word_hashes: np.ndarray,
    ) -> None:
        context, word = np.divmod(arcs, self.vocabulary)
        self.levels.append(slice(len(self.hash), len(self.hash) + len(arcs)))
        self.hash = np.concatenate(
            [self.hash, mix64(self.hash[context] * GOLDEN_GAMMA + word_hashes[word])]
        )
        self.context, self.word, self.suffix, self.count = (
            np.concatenate(pair, dtype=np.int32)
            for pair in zip(
                (self.context, self.word, self.suffix, self.count),
                (context, word, suffix, count),
            )
        )


class Automaton:
    """The part of the backoff automaton reachable from a batch of texts, built from corpus-wide n-gram ``counts``.

    ``tokens`` and ``types`` are the total and distinct token counts in the training data. State IDs are n-gram IDs.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        tokens: int,
        types: int,
        smoothing: Smoothing,
    ):
        unigrams = ngrams.levels[0]
        top_level = ngrams.levels[-1]
        backoff_mass = smoothing.novelty(counts[: top_level.start])
        probs = np.ones(len(counts))
        probs[unigrams] = (counts[unigrams] + 0.5) / (tokens + 0.5 * (types + 1))
        for level in ngrams.levels[1:]:
            context = ngrams.context[level]
            suffix_probs = probs[ngrams.suffix[level]]
            probs[level] = (counts[level] + backoff_mass[context] * suffix_probs) / (
                counts[context] + backoff_mass[context]
            )

        is_arc = counts > 0
        is_arc[unigrams] = True
        arcs = np.flatnonzero(is_arc)
        self._vocabulary = ngrams.vocabulary
        self._memory = smoothing.order - 1
        self._arcs = pd.Index(
            ngrams.context[arcs].astype(np.int64) * self._vocabulary + ngrams.word[arcs]
        )
        self._arc_weight = np.log10(probs[arcs])
        self._arc_target = np.where(
            (arcs < top_level.start) & (counts[arcs] > 0), arcs, ngrams.suffix[arcs]
        )
        self._failure_weight = np.log10(
            backoff_mass / (counts[: top_level.start] + backoff_mass)
        )
        self._failure_target = ngrams.suffix
        self.word_weight = np.log10(probs[unigrams])

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, in place, and return the log10 probabilities of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._vocabulary + words[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return weights

    def score(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, computed in one left-to-right pass.

        Texts are processed in vectorised lanes, and long texts span several. A state depends only on the last few
        words, so each lane first replays those without scoring them to recover the previous lane's exact final state.
        """
        text_ids, first_scored, lengths = split_ranges(
            offsets[:-1] + 1, np.diff(offsets) - 1, _LANE_TOKENS
        )
        starts = np.maximum(first_scored - self._memory, offsets[text_ids])
        steps = first_scored + lengths - starts
        longest_first = np.argsort(-steps, kind="stable")
        text_ids, first_scored, starts, steps = (
            array[longest_first] for array in (text_ids, first_scored, starts, steps)
        )

        states = np.full(len(steps), ROOT)
        totals = np.zeros(len(steps))
        for step in range(steps.max(initial=0)):
            active = slice(np.count_nonzero(steps > step))
            positions = starts[active] + step
            totals[active] += self.advance(states[active], tokens[positions]) * (
                positions >= first_scored[active]
            )
        return np.bincount(text_ids, totals, len(offsets) - 1)
