import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from askframe.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, plan_of, collect_sorted_rows

SCHEMA = "doc_id long, text string, domain string, lang string"
LEVELS = ("domain", "lang")


def corpus(spark, tokens_by_leaf: dict[tuple, int], words_per_doc: int = 10):
    leaves = [
        leaf
        for leaf, tokens in tokens_by_leaf.items()
        for _ in range(tokens // words_per_doc)
    ]
    return make_df(
        spark,
        [(doc_id, "w " * words_per_doc, *leaf) for doc_id, leaf in enumerate(leaves)],
        SCHEMA,
    )


def sampled_tokens_by_leaf(mixed_df) -> dict[tuple, int]:
    return {
        row[:2]: row[2]
        for row in collect_sorted_rows(mixed_df.groupBy(*LEVELS).sum("taken_tokens"))
    }


def reference_allocation(budget: float, weights: dict, capacities: dict) -> dict:
    """Allocate the budget by weight, capping each node at its capacity and recursively redistributing the excess."""
    shares = {
        node: budget * weight / sum(weights.values())
        for node, weight in weights.items()
    }
    capped = {
        node: capacities[node] for node in weights if capacities[node] <= shares[node]
    }
    uncapped_weights = {
        node: weight for node, weight in weights.items() if node not in capped
    }
    return (
        capped
        | reference_allocation(
            budget - sum(capped.values()), uncapped_weights, capacities
        )
        if capped
        else shares
    )


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    docs = corpus(
        spark,
        {
            ("web", "en"): 5000,
            ("web", "de"): 100,
            ("books", "en"): 600,
            ("books", "de"): 600,
        },
    )
    config = MixtureConfig(LEVELS, total_tokens=2000)
    assert sampled_tokens_by_leaf(mix_sources(docs, config)) == {
        ("web", "en"): 900,
        ("web", "de"): 100,
        ("books", "en"): 500,
        ("books", "de"): 500,
    }
    assert (
        sampled_tokens_by_leaf(mix_sources(docs, replace(config, total_tokens=4001)))[
            ("web", "en")
        ]
        == 4001 - 1300
    )


def test_budgets_match_reference_allocation(spark):
    rng = random.Random(4)
    available_tokens = {
        (domain, lang): 10 * rng.choice([1, 5, 40, 900])
        for domain in "abcd"
        for lang in "vwxyz"
    }
    domain_weights, lang_weights = (
        {name: rng.uniform(0.1, 5) for name in names} for names in ("abcd", "vwxyz")
    )
    weights = {(d,): w for d, w in domain_weights.items()} | {
        (WILDCARD, lang): w for lang, w in lang_weights.items()
    }
    weights["a", "v"] = 9
    config = MixtureConfig(LEVELS, weights, total_tokens=30_011, max_epochs=2)
    sampled_tokens = sampled_tokens_by_leaf(
        mix_sources(corpus(spark, available_tokens), config)
    )

    assert sum(sampled_tokens.values()) == 30_011
    capacities = {
        domain: 2 * sum(available_tokens[domain, lang] for lang in lang_weights)
        for domain in domain_weights
    }
    for domain, budget in reference_allocation(
        30_011, domain_weights, capacities
    ).items():
        leaf_weights = {
            (domain, lang): weights.get((domain, lang), weight)
            for lang, weight in lang_weights.items()
        }
        for leaf, expected in reference_allocation(
            budget,
            leaf_weights,
            {leaf: 2 * available_tokens[leaf] for leaf in leaf_weights},
        ).items():
            assert sampled_tokens[leaf] == pytest.approx(expected, abs=2)


def test_leaf_samples_full_epochs_then_prefix_of_seeded_shuffle(spark):
    docs = corpus(spark, {("web", "en"): 10_000})
    config = MixtureConfig(LEVELS, total_tokens=23_005, max_epochs=3, seed=7)
    mixed_rows = collect_sorted_rows(
        mix_sources(docs.repartition(3), config), "epoch", "doc_id", "taken_tokens"
    )
    assert Counter(epoch for epoch, *_ in mixed_rows) == {0: 1000, 1: 1000, 2: 301}

    sort_key = xxhash64(lit(7), lit(2).cast("long"), xxhash64("doc_id", "text"))
    *full_doc_ids, truncated_doc_id = [
        row.doc_id for row in docs.orderBy(sort_key).take(301)
    ]
    assert set(mixed_rows[2000:]) == {(2, doc_id, 10) for doc_id in full_doc_ids} | {
        (2, truncated_doc_id, 5)
    }


def test_handles_edge_case_rows_without_python_udfs(spark):
    rows = [
        (None, "no id", None, None),
        (1, None, "web", "en"),
        (2, " \n", "web", "en"),
        *[(3, "twice over", "web", "en")] * 2,
        (4, "unwanted", "spam", "en"),
        (5, "long " * 200_000, "web", None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs, MixtureConfig(LEVELS, {("spam",): 0}, corpus_share=9))
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch", "n_tokens", "leaf") == [
        (None, 0, 2, "mine"),
        *[(3, 0, 2, "mine")] * 2,
        (5, 0, 200_000, "mine"),
    ]
    assert "Python" not in plan_of(mixed_df)


@pytest.mark.parametrize(
    "weights",
    [{("a",): -1}, {(): 1}, {("a", WILDCARD, "c"): 1}, {("a",): float("nan")}],
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(("x", "y", "z"), weights)
