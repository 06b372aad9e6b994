import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from askframe.llm.backoff import Smoothing
from askframe.llm.blocks import (
    PACKET_SCHEMA,
    DocumentBlocks,
    get_block_id,
    unpack_packets,
)
from askframe.llm.lm_scoring import score_texts
from askframe.llm.queries import language_model_scores
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir


class ReferenceModel:
    """Recursive reference implementation of the language model, with n-gram counts in a dictionary."""

    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing, sequences = smoothing, [self.tokens(text) for text in texts]
        self.counts = Counter(
            tokens[start : start + length]
            for tokens in sequences
            for length in range(1, smoothing.order + 1)
            for start in range(len(tokens) - length + 1)
        )
        self.vocabulary = {token for tokens in sequences for token in tokens[1:]}
        self.total = sum(len(tokens) - 1 for tokens in sequences)

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return ("start", *(text or "").encode().lower().split(), "end")

    def probability(self, context: tuple, token) -> float:
        count = self.counts[(*context, token)]
        if not context:
            return (count + 0.5) / (self.total + 0.5 * (len(self.vocabulary) + 1))
        backoff_mass = (
            self.smoothing.novelty_scale
            * max(self.counts[context], 1) ** self.smoothing.novelty_power
        )
        return (count + backoff_mass * self.probability(context[1:], token)) / (
            self.counts[context] + backoff_mass
        )

    def score(self, text: str | None, order: int) -> float:
        tokens = self.tokens(text)
        positions = range(1, len(tokens))
        return sum(
            math.log10(
                self.probability(tokens[max(pos - order + 1, 0) : pos], tokens[pos])
            )
            for pos in positions
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_reference_model(spark, order):
    texts = [random_text(n, n % 40, vocabulary=9) for n in range(80)] + [
        random_text("long", 3000, vocabulary=30)
    ] * 2
    texts += [
        None,
        "",
        " \t\x0b",
        "Ab aB É é\u00a0x </s> <s> start end",
        "ab\x1cab unseen É",
    ]
    rows = [(None, "no id"), (0, texts[0]), *enumerate(texts)]
    smoothing = Smoothing(order)
    model = ReferenceModel(
        [text for doc_id, text in rows if (doc_id or 0) % 3 != 2], smoothing
    )
    scored_df = score_texts(
        with_conflicting_columns(documents(spark, rows)),
        col("doc_id") % 3 == 2,
        smoothing,
        4000,
    )

    for actual, (doc_id, text) in zip(
        collect_sorted_rows(scored_df), rows, strict=True
    ):
        tokens = model.tokens(text)[1:]
        in_vocab_count = sum(token in model.vocabulary for token in tokens)
        assert actual[:5] == (
            doc_id,
            (doc_id or 0) % 3 == 2,
            len(tokens),
            in_vocab_count,
            model.total,
        )
        assert actual[5:7] == pytest.approx(
            (model.score(text, 1), model.score(text, order)), rel=1e-9
        )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(
        [random_text(n, 30, vocabulary=6) for n in range(20)], Smoothing()
    )
    for context in [
        (),
        ("start",),
        ("start", b"ob"),
        (b"oc", b"od"),
        (b"unseen", b"ob"),
    ]:
        assert sum(
            model.probability(context, token)
            for token in [*model.vocabulary, b"unseen"]
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    assert collect_sorted_rows(
        score_texts(documents(spark, [(1, "a b")]), lit(True))
    ) == [(1, True, 3, 0, 0, 0, 0, 1)]


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark):
    held_out_df = language_model_scores(spark, sample_dir("sf0.01")).filter("held_out")
    gains = [
        score - base_score
        for score, base_score in collect_sorted_rows(held_out_df, "score", "base_score")
    ]
    assert sum(gains) > 0 and np.median(gains) > 0


@pytest.mark.parametrize("fan_out", [3, 100])
def test_router_delivers_records_in_order_for_any_hop_count(spark, fan_out):
    blocks = DocumentBlocks(
        documents(spark, [(n, "x" * 68) for n in range(400)]),
        block_bytes=4000,
        fan_out=fan_out,
    )
    router = blocks.router

    def send(docs: pa.Table) -> pa.Table:
        return router.pack(
            get_block_id(docs), np.arange(30) % 10, value=np.arange(30, dtype=np.uint16)
        )

    def receive(packets: pa.Table) -> pa.Table:
        records = unpack_packets(packets)
        values = records["value"][np.argsort(records["sender"], kind="stable")]
        return pa.table({"block": [get_block_id(packets)], "values": [values.tolist()]})

    sent_df = blocks.map(send, PACKET_SCHEMA)
    received_df = (
        router.deliver(sent_df)
        .groupBy("block")
        .applyInArrow(receive, "block long, values array<long>")
    )
    assert collect_sorted_rows(received_df) == [
        (block, [block, block + 10, block + 20] * 10) for block in range(10)
    ]
    assert sent_df.count() <= 10 * fan_out


def test_full_key_scores_are_independent_of_block_size(spark):
    docs = documents(
        spark, [(row["doc_id"], row["text"]) for row in read_sample_table("documents")]
    )
    large_block_scores, small_block_scores = (
        collect_sorted_rows(
            score_texts(docs, block_bytes=size, full_keys=True), "score"
        )
        for size in (1 << 22, 1 << 16)
    )
    assert [score for (score,) in large_block_scores] == pytest.approx(
        [score for (score,) in small_block_scores], rel=1e-12
    )
