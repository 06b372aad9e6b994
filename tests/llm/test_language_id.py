import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from askframe.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_classifier,
)
from askframe.llm.queries import document_languages
from askframe.llm.recurrent import (
    PAD,
    Network,
    compute_gradients,
    predict_position_probs,
    init_network,
    pad_sequences,
)
from tests.llm.corpora import (
    FOREIGN_TEXTS,
    documents,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir

LABELLED_TEXTS = [
    ("abba baba ab " * 30, "ab"),
    ("xyzzy zyx yy " * 30, "xy"),
    ("no label", None),
    (None, "no"),
    ("1", "x"),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_language_classifier(
        make_df(spark, LABELLED_TEXTS, "text string, lang string"),
        TrainingConfig(steps=60),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(np.float64) for weights in init_network(3, 4, rng))
    )
    sequences = pad_sequences(
        rng.integers(5, size=30, dtype=np.uint8), np.array([0, 9]), np.array([7, 4])
    )
    labels = [2, 0]

    def compute_loss() -> float:
        true_label_probs = predict_position_probs(network, sequences)[
            labels, :, [0, 1]
        ].T
        return -np.log(true_label_probs[sequences != PAD]).mean()

    for weights, gradient in zip(
        network, compute_gradients(network, sequences, np.array(labels))
    ):
        direction = rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_position_probs_use_bidirectional_context_and_ignore_padding():
    network = init_network(4, 2, np.random.default_rng(0))
    sequences = np.array([[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]]).T
    middle_probs = predict_position_probs(network, sequences)[0, 1]
    assert len(set(middle_probs)) == 3
    assert predict_position_probs(network, sequences[:3])[0, 1] == pytest.approx(
        middle_probs
    )


def test_accuracy_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table("documents", "sf0.01")
    }
    held_out = (
        document_languages(spark, sample_dir("sf0.01")).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(held_out) > 200 and all(0 <= row.score <= 1 for row in held_out)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )


def reference_probabilities(network, text):
    """Run the bidirectional GRU byte by byte over the full text and return the mean language probabilities."""
    logits = np.tile(network.bias.T.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj = network.inputs[:, text[pos] + (PAD + 1) * direction]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.output[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("window", [1, 7, 64, 1024])
@pytest.mark.parametrize("longer_memory", [0, 4])
def test_windowed_inference_matches_full_sequence_reference(
    classifier, window, longer_memory
):
    inputs = (
        classifier.network.inputs + np.float32([0, longer_memory, 0])[:, None, None]
    )
    model = replace(classifier, network=classifier.network._replace(inputs=inputs))
    texts = [b"a", b"abba" + b" " * 500 + b"zyx", b"xy ab " * 40, b"zzzzzzz"]
    expected = np.array(
        [reference_probabilities(model.network, text) for text in texts]
    )
    assert model.probabilities(pa.array(texts), window) == pytest.approx(
        expected, abs=1e-3
    )


def test_training_uses_all_parts_of_long_texts(spark):
    words_by_lang = {
        "ab": ["abba ", "baab ", "cddc "],
        "xy": ["xyzzy ", "uvvu ", "wwtt "],
    }
    labelled = [
        ("".join(word * 20_000 for word in words), lang)
        for lang, words in words_by_lang.items()
    ]
    model = train_language_classifier(
        make_df(spark, labelled, "text string, lang string"), TrainingConfig(steps=60)
    )
    eval_df = make_df(
        spark,
        [(word * 9, lang) for lang, words in words_by_lang.items() for word in words]
        + labelled,
        "text string, lang string",
    )
    assert (
        identify_languages(eval_df, model)
        .filter("lang_pred = lang AND score > 0.95")
        .count()
        == 8
    )


def test_ties_resolve_to_first_language(spark, classifier):
    network = classifier.network._replace(
        output=0 * classifier.network.output, bias=0 * classifier.network.bias
    )
    result_df = identify_languages(
        documents(spark, [(1, "xyzzy")]), replace(classifier, network=network)
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("ab", 0.5)]


def test_filter_drops_unknown_languages_and_keeps_mixed_known_languages(spark):
    rows = [(row["text"], row["lang"]) for row in read_sample_table("documents")]
    examples = {lang: text[:400] for text, lang in rows if len(text) > 400}
    rows += [
        (f"{examples['en']} {examples[other_lang]}", None)
        for other_lang in ("de", "es", "fr")
    ]
    foreign_rows = [
        (text, "fr" if i % 2 else None) for i, text in enumerate(FOREIGN_TEXTS)
    ]
    docs = make_df(spark, rows + foreign_rows, "text string, lang string")
    assert set(
        collect_sorted_rows(
            filter_by_language_score(
                docs, train_language_classifier(docs), 0.4, min_familiarity=0.5
            )
        )
    ) == set(rows)


def test_long_text_is_scored_without_truncation(classifier):
    (probs,) = classifier.probabilities(pa.array(["abba " * 40_000 + "xyzzy" * 60_000]))
    assert classifier.languages == ("ab", "xy") and probs == pytest.approx(
        [0.4, 0.6], abs=0.02
    )


def test_handles_edge_case_rows(spark, classifier):
    rows = [(None, "BABA"), (1, None), (2, ""), (3, "12 !? €"), (4, "zyx"), (4, "zyx")]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = identify_languages(docs, classifier).withColumn(
        "score", F.round("score")
    )
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred", "score") == [
        (None, "ab", 1),
        *[(doc_id, "und", 0) for doc_id in (1, 2, 3)],
        *[(4, "xy", 1)] * 2,
    ]
    filtered_df = filter_by_language_score(docs, classifier, 0.0)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(None, "mine"), *[(4, "mine")] * 2]


@pytest.mark.parametrize(
    "labelled, expected",
    [(LABELLED_TEXTS[2:], ("und", 0)), (LABELLED_TEXTS[1:], ("xy", 1))],
)
def test_training_is_skipped_with_fewer_than_two_languages(spark, labelled, expected):
    classifier = train_language_classifier(
        make_df(spark, labelled, "text string, lang string")
    )
    docs = documents(spark, [(1, "abba"), (2, "?")])
    assert collect_sorted_rows(identify_languages(docs, classifier).drop("text")) == [
        (1, *expected),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(filter_by_language_score(docs, classifier, 0.5)) == [
        (1, "abba")
    ]
