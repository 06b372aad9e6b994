import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import bitwise_not, col, lit, nullif

from askframe.llm.queries import importance_sample
from askframe.llm.radix_sort import radix_ranks
from askframe.llm.resampling import (
    SamplingConfig,
    NgramFeatures,
    rank_by_importance,
    resample,
)
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir


def reference_ranks(docs, targets, features=NgramFeatures(), config=SamplingConfig()):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        widths = range(1, features.max_words + 1)
        ngrams = [
            " ".join(words[start : start + width])
            for width in widths
            for start in range(len(words) - width + 1)
        ]
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_size = corpus_counts.total() + features.buckets
    target_size = target_counts.total() + features.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_size
        / ((corpus_counts[bucket] + 1) * target_size)
        for bucket in corpus_counts
    }
    rows, candidates = [], []
    for doc_id, text in docs:
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        )
        uniform = (
            int(hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        rows.append([doc_id, len(hash_ngrams(text)), weight, score, None])
        if doc_id is not None and len(tokenize(text)) >= config.min_words:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(
        candidates[: config.percent * len(candidates) // 100], 1
    ):
        row[-1] = rank
    return Counter(map(tuple, rows))


def test_importance_sample_matches_reference(spark):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_table("documents", "sf0.01")
    ]
    targets = [row["text"] for row in read_sample_table("benchmark", "sf0.01")]
    result_df = importance_sample(spark, sample_dir("sf0.01"))
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert Counter(collect_sorted_rows(result_df)) == reference_ranks(docs, targets)


@pytest.mark.parametrize("targets", [[], [None, "", "Éa b_c D", random_text(1, 50)]])
def test_handles_edge_case_rows(spark, targets):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "a b c d"),
        (-(2**63), "ÉA\xa0x b_c\x00d"),
        (2**63 - 1, "A b c"),
    ]
    docs += [
        (4, random_text(0, 200_000)),
        *[(5, random_text(1, 30))] * 4,
        (5, "same id, other text"),
    ]
    features = NgramFeatures(max_words=2, buckets=97)
    config = SamplingConfig(percent=70, min_words=3, seed=1)
    target_df = with_conflicting_columns(make_df(spark, zip(targets), "text string"))
    result_df = rank_by_importance(
        with_conflicting_columns(documents(spark, docs)), target_df, features, config
    )
    assert Counter(collect_sorted_rows(result_df)) == reference_ranks(
        docs, targets, features, config
    )


def test_resample_favours_texts_similar_to_target(spark):
    rows = [
        (doc_id, random_text(doc_id, 60, vocabulary=5000 if doc_id % 10 else 40))
        for doc_id in range(200)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled_df = resample(
        docs, documents(spark, [(0, random_text("target", 2000, vocabulary=40))])
    )
    assert (
        sampled_df.columns == docs.columns
        and collect_sorted_rows(sampled_df, "doc_id", "text") == rows[::10]
    )


@pytest.mark.parametrize("digit_bits, block_rows", [(3, 7), (16, 1000)])
def test_radix_ranks_match_builtin_sort(spark, digit_bits, block_rows):
    rng = random.Random(0)
    rows = [
        (rng.choice([5, 5, rng.randint(-40, 40)]), number)
        for number in rng.sample(range(-200, 300), 400)
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, "value long, number long")
    ).repartition(3)
    ranked_df = radix_ranks(
        df, [bitwise_not("value"), col("number")], digit_bits, block_rows
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_rows(ranked_df, "rank", "value", "number") == [
        (rank, *row) for rank, row in enumerate(sorted_rows, 1)
    ]


def test_equal_keys_get_consecutive_ranks_and_null_keys_are_rejected(spark):
    assert collect_sorted_rows(
        radix_ranks(spark.range(0, 5, 1, 3), [lit(7)]), "rank"
    ) == [(1,), (2,), (3,), (4,), (5,)]
    with pytest.raises(ValueError, match="null"):
        radix_ranks(spark.range(2), [nullif("id", lit(1))])
