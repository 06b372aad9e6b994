import functools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from askframe.llm.queries import document_token_counts
from askframe.llm.token_counts import (
    ENCODERS,
    TOKENIZER_DIR_ENV_VAR,
    CachedWordEncoder,
    count_tokens,
    encode_in_chunks,
)
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
ENCODINGS = [(VOCABULARIES[0], True), *((name, False) for name in VOCABULARIES)]

# Inputs sensitive to chunk boundaries: special tokens, contractions, combining marks, long words and character runs.
EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> </s> it's 'll ' !!! 12345 İ ΣΑΣ 😀 文字 the Quick".split(),
    *[
        "e\u0301",
        "\u0323" * 9,
        "\u1100\u1161\u11a8",
        "▁",
        "\u00a0",
        "\u2003",
        "\x1c",
        "\x00",
        "a" * 70,
        "." * 40,
    ],
    *[" "] * 12,
    *["\n", "\t", "\r\n", " " * 30],
]


def random_edge_case_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


@functools.cache
def whole_text_encoder(vocabulary: str):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], vocabulary)
    if vocabulary.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary, by_word", ENCODINGS)
def test_chunked_encoding_matches_whole_text_encoding(vocabulary, by_word):
    path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], vocabulary)
    encoder = ENCODERS[path.suffix](path.read_bytes())
    encoder = CachedWordEncoder(encoder) if by_word else encoder
    long_runs = [
        "x" * 3000,
        " " * 3000,
        "a" + " " * 999 + "b",
        "文字" * 900,
        "y" * 900 + " " + random_text(0, 300),
    ]
    for index, text in enumerate(
        [*long_runs, *(random_edge_case_text(seed, 200) for seed in range(150))]
    ):
        chunks = list(
            encode_in_chunks(encoder, text, 5 + 7 * (index % 23), 1 + index % 60)
        )
        assert np.concatenate(chunks).tolist() == whole_text_encoder(vocabulary)(text)
    assert len(list(encode_in_chunks(encoder, random_text(1, 2000), 1000, 80))) > 10


@pytest.mark.parametrize("vocabulary, by_word", ENCODINGS)
def test_token_counts_match_reference_tokenizer(spark, vocabulary, by_word):
    texts = [
        None,
        "",
        " ",
        random_text(2, 30_000),
        *(random_edge_case_text(seed, 40) for seed in range(200)),
    ]
    texts += [row["text"] for row in read_sample_table("documents")[:50]]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        2000,
        by_word=by_word,
    )
    expected = [
        (doc_id, len(whole_text_encoder(vocabulary)(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected


@pytest.mark.parametrize("vocabulary", [*VOCABULARIES[1:], "vocabulary.txt"])
def test_per_word_counting_rejects_unsupported_vocabularies(spark, vocabulary):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), vocabulary, by_word=True)


def test_job_chunks_long_texts_and_flags_those_over_token_limit(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table("documents", "sf0.01")
    }
    counts = {
        doc_id: len(whole_text_encoder(VOCABULARIES[0])(text))
        for doc_id, text in texts.items()
    }
    actual = collect_sorted_rows(document_token_counts(spark, sample_dir("sf0.01")))
    assert [row[:4] for row in actual] == [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert max(row[4] for row in actual) > 1
