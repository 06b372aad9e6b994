"""Language identification with a byte-level bidirectional RNN whose per-byte predictions are pooled over each text.

The network is trained on a bounded sample of full texts. It is only a few kilobytes, so it is serialized with each task
and inference needs no shuffle. Both directions carry their hidden state across the entire text, regardless of length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    lower,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from askframe.llm.arrays import find_runs, get_bytes_and_offsets, to_numpy
from askframe.llm.columns import (
    unpack_row,
    use_small_batches,
    pack_row,
    with_struct_fields,
)
from askframe.llm.familiarity import NgramBitset
from askframe.llm.recurrent import (
    WINDOW_BYTES,
    Network,
    sum_label_probs,
    init_network,
    pad_sequences,
    train,
)
from askframe.operators.frames import compute_once
from askframe.operators.ranking import top_per_group
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

UNDETERMINED = "und"
_OVERSAMPLING = 1.5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the classifier.

    The sample contains at most ``rows_per_language`` documents per language and ``max_rows`` in total, selected by text
    hash. Each of the ``steps`` samples ``batch_size`` sequences of ``sequence_bytes`` at random offsets in these texts,
    uniformly across languages. Sequences are extracted on the executors, so full texts are not collected to the driver.
    """

    rows_per_language: int = 1000
    max_rows: int = 20_000
    units: int = 8
    steps: int = 250
    batch_size: int = 48
    sequence_bytes: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained network and its language labels, in alphabetical order.

    ``familiarity`` holds each language's baseline: the fraction of its training sequences' n-grams in ``spellings``.
    """

    languages: tuple[str, ...]
    network: Network
    spellings: NgramBitset
    familiarity: np.ndarray

    def probabilities(self, texts: pa.Array, window: int = WINDOW_BYTES) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes. Empty texts get 0."""
        data, offsets = get_bytes_and_offsets(texts)
        return (
            sum_label_probs(self.network, data, offsets, window)
            / np.maximum(np.diff(offsets), 1)[:, None]
        )


def train_language_classifier(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` of a bounded sample that is independent of partitioning and ids.

    Rows with no language or no letters are ignored. If no rows remain, the model has no languages.
    """
    sample = snapshot(_sample_per_language(labelled_docs, config))
    text_sizes = (
        sample.select("lang", "rank", length("bytes").alias("size"))
        .orderBy("lang", "rank")
        .toArrow()
    )
    languages = tuple(text_sizes["lang"].unique().to_pylist())
    rng = np.random.default_rng(config.seed)
    network = init_network(config.units, len(languages), rng)
    sequences, labels = _build_training_sequences(sample, text_sizes, config, rng)
    if len(languages) > 1:
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        )
        train(
            network,
            _iter_training_batches(sequences, labels, config.steps),
            learning_rates,
        )
    known_ngrams = NgramBitset.of(sample.select("bytes"))
    language_texts = (
        b" ".join(sequences.filter(labels == label).to_pylist())
        for label in range(len(languages))
    )
    return LanguageClassifier(
        languages,
        network,
        known_ngrams,
        np.array([*map(known_ngrams.share, language_texts)]),
    )


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

    Only the text column is read. If it is null or has no letters, or the model has no languages, the result is 'und'
    with score 0. Ties are broken alphabetically. Duplicate rows are kept, existing columns with the output names are
    overwritten, and an empty input gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    return with_struct_fields(docs, _predict_language(model, col("text")))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageClassifier,
    min_score: float,
    min_familiarity: float = 0.0,
) -> DataFrame:
    """Keep documents whose top language score is at least ``min_score``. Those with no letters are always dropped.

    The network predicts one of its languages even for text in an unseen language, so a text's fraction of known n-grams
    must also be at least ``min_familiarity`` times the baseline for the predicted language. A model with no languages
    drops only the documents with no letters.
    """
    if not model.languages:
        return docs.filter(_has_letter(col("text")))

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        score = probabilities.max(axis=1)
        baseline = model.familiarity[probabilities.argmax(axis=1)]
        familiarity = np.array(
            [model.spellings.share(text.as_py() or b"") for text in texts]
        )
        return pa.array(
            (score > 0)
            & (score >= min_score)
            & (familiarity >= min_familiarity * baseline)
        )

    use_small_batches(docs.sparkSession)
    flagged = compute_once(
        docs.select(pack_row(docs)),
        "stays",
        is_identified(_to_model_input(col("row.text"))),
    )
    return unpack_row(flagged.filter("stays"), {})


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _case_folded_bytes(text: Column) -> Column:
    """Convert text to lowercase bytes for the network, since a small training sample may have no uppercase text."""
    return lower(text).cast("binary")


def _to_model_input(text: Column) -> Column:
    return when(_has_letter(text), _case_folded_bytes(text))


def _predict_language(model: LanguageClassifier, text: Column) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        score = probabilities.max(axis=1).clip(0, 1)
        labels = np.where(score > 0, probabilities.argmax(axis=1), len(model.languages))
        predictions = pa.array([*model.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])

    return predict(_to_model_input(text))


def _sample_per_language(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per ``lang``, returning their ``bytes`` and ``rank``.

    Per-language counts are computed first to estimate a hash threshold, so texts above it are never shuffled or sorted.
    """
    df = labelled_docs.select(col("lang").cast("string").alias("lang"), "text").filter(
        _has_letter(col("text"))
    )
    df = df.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(config.seed), "text"), 1)
    )
    threshold = (
        2.0**63
        * _OVERSAMPLING
        * config.rows_per_language
        / approx_count_distinct("draw")
    )
    thresholds = broadcast_if_small(
        snapshot(df.groupBy("lang").agg(threshold.alias("bound")))
    )
    candidates = (
        df.join(thresholds, "lang")
        .filter("draw <= bound")
        .dropDuplicates(["lang", "draw"])
    )
    candidates = snapshot(
        candidates.select(
            "lang", "draw", _case_folded_bytes(col("text")).alias("bytes")
        )
    )
    ranked = top_per_group(
        candidates.drop("bytes"), ["lang"], ["draw"], config.rows_per_language, "rank"
    )
    return candidates.join(
        broadcast(ranked.orderBy("rank", "lang").limit(config.max_rows)),
        ["lang", "draw"],
    )


def _build_training_sequences(
    sample: DataFrame,
    text_sizes: pa.Table,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the sequences for all training steps and their language indices, given the sizes of the sampled texts."""
    first_rows, row_counts = find_runs(to_numpy(text_sizes["lang"]))
    labels = rng.integers(
        len(first_rows), size=config.steps * config.batch_size if len(text_sizes) else 0
    )
    selected = text_sizes.take(first_rows[labels] + rng.integers(row_counts[labels]))
    starts = rng.integers(
        np.maximum(to_numpy(selected["size"]) - config.sequence_bytes, 0) + 1,
        dtype=np.int32,
    )
    sequence_specs = selected.append_column("start", [starts]).append_column(
        "number", [np.arange(len(labels))]
    )
    joined = sample.join(
        broadcast(sample.sparkSession.createDataFrame(sequence_specs)), ["lang", "rank"]
    )
    sequence = substring("bytes", col("start") + 1, config.sequence_bytes).alias(
        "sequence"
    )
    return (
        joined.select("number", sequence).toArrow().sort_by("number")["sequence"],
        labels,
    )


def _iter_training_batches(
    sequences: pa.ChunkedArray, labels: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of concatenated sequence pairs, so the network learns to handle language switches within a text."""
    data, offsets = get_bytes_and_offsets(sequences)
    for batch in np.array_split(np.arange(len(labels)), steps):
        symbols = pad_sequences(data, offsets[batch], np.diff(offsets)[batch])
        yield tuple(
            np.vstack([array, np.roll(array, 1, axis=1)])
            for array in np.broadcast_arrays(symbols, labels[batch])
        )
