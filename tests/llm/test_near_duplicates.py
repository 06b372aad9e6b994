import itertools
import random
from collections import Counter

import numpy as np
import pytest

from askframe.llm import near_duplicates
from askframe.llm.bag_minhash import Bags, compute_signatures
from askframe.llm.components import connected_components
from askframe.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def make_bags(*bags: dict[int, int]) -> Bags:
    elements, weights = zip(*(item for bag in bags for item in bag.items()))
    return Bags(
        np.array([len(bag) for bag in bags]),
        np.array(elements, np.uint64),
        np.array(weights),
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (
        (left & right).total() / (left | right).total()
        if left.keys() & right.keys()
        else 0
    )


def reference_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_clusters(rows: list[tuple[int, str]]) -> list[tuple[int, int]]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = {doc_id: count_shingles(text.lower().split()) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(bags, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return sorted(reference_components(bags, edges).items())


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 10}),
        ({1: 900}, {1: 1000}),
        ({1: 3, 2: 20, 3: 1}, {1: 7, 2: 13, 4: 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 5}, {2: 5}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    match_rates = [
        np.equal(*compute_signatures(make_bags(one, other), 256, seed)).mean()
        for seed in range(30)
    ]
    expected = weighted_jaccard(Counter(one), Counter(other))
    expected_std = np.sqrt(expected * (1 - expected) / 256)
    assert np.mean(match_rates) == pytest.approx(
        expected, abs=4 * expected_std / np.sqrt(30)
    )
    assert np.std(match_rates) == pytest.approx(expected_std, rel=0.5)


def test_union_signature_is_elementwise_minimum():
    left = Counter({1: 37, 2: 5, 3: 1})
    right = Counter({1: 12, 2: 600, 4: 3})
    left_sig, right_sig, empty_sig, union_sig = compute_signatures(
        make_bags(left, right, {}, left | right), 64
    )
    assert (
        np.array_equal(np.minimum(left_sig, right_sig), union_sig)
        and np.isinf(empty_sig).all()
    )
    assert np.array_equal(compute_signatures(make_bags(left), 64)[0], left_sig)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(100), 100)),
        *((199, n) for n in range(100, 199)),
    ]
    edges += [rng.sample(range(200, 400), 2) for _ in range(120)]
    result_df = connected_components(
        make_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
        )
    )
    assert collect_sorted_rows(result_df) == [
        pair
        for pair in reference_components(range(400), edges).items()
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize("tile_bytes", [1 << 20, 20_000])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_bytes):
    base = random_text("base", 150)
    chain = [random_text("chain", 300)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 5))
    variants = [replace_random_words(base, n, 1 + n % 7) for n in range(120)]
    outliers = [replace_random_words(text, "twin", 1) for text in variants[6::7]]
    repetitive_texts = [
        random_text("loop", 10) + f" {random_text('loop', 10)}" * repeats
        for repeats in (2, 20, 22)
    ]
    texts = [*chain, *variants, *outliers, *repetitive_texts, base, base.upper()]
    texts += [row["text"] for row in read_sample_table("documents")]
    rows = list(zip(random.Random(1).sample(range(len(texts)), len(texts)), texts))
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), tile_bytes=tile_bytes)
    ) == reference_clusters(rows)


def test_prunes_texts_sharing_only_boilerplate_without_losing_matches(
    spark, monkeypatch
):
    texts = [f"{random_text('passage', 70)} {random_text(n, 34)}" for n in range(200)]
    at_threshold = [" ".join(text.split()[:84]) for text in texts[:20]]
    rows = list(
        enumerate(
            [
                *texts,
                *at_threshold,
                *(replace_random_words(text, 0, 1) for text in texts[20:40]),
            ]
        )
    )
    compared_nodes = set()
    original_fn = near_duplicates._stray_seats

    def record_assignments(members, tile_bytes):
        assignments_df = original_fn(members, tile_bytes)
        compared_nodes.update(
            node for (node,) in collect_sorted_rows(assignments_df, "node")
        )
        return assignments_df

    monkeypatch.setattr(near_duplicates, "_CROWD_CLASSES", 0)
    monkeypatch.setattr(near_duplicates, "_stray_seats", record_assignments)
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), tile_bytes=20_000)
    ) == reference_clusters(rows)
    assert compared_nodes and not compared_nodes & set(range(40, 200))


def test_tile_assignments_stay_linear_for_duplicate_pairs_sharing_boilerplate(
    spark, monkeypatch
):
    texts = [f"{random_text('passage', 70)} {random_text(n, 34)}" for n in range(1000)]
    assignment_dfs = []
    original_fn = near_duplicates._stray_seats

    def record_assignments(members, tile_bytes):
        assignment_dfs.append(original_fn(members, tile_bytes))
        return assignment_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_CROWD_CLASSES", 1)
    monkeypatch.setattr(near_duplicates, "_stray_seats", record_assignments)
    docs = documents(spark, enumerate([*texts, *(f"{text} twin" for text in texts)]))
    assert collect_sorted_rows(cluster_near_duplicates(docs, tile_bytes=50_000)) == [
        (n, n % 1000) for n in range(2000)
    ]
    assert assignment_dfs[0].count() <= 2 * 2000


def test_prefix_filter_has_no_false_negatives_with_weighted_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_CROWD_CLASSES", -1)
    rng = random.Random(3)
    passages = [random_text(f"part {n}", rng.randrange(8, 60)) for n in range(6)]
    rows = [
        (n, " ".join(rng.choices(passages, k=rng.randint(2, 7)))) for n in range(150)
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), tile_bytes=5000)
    ) == reference_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    words = random_text("edge", 104).split()
    long_text = random_text("long", 60_000)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "Two\nwords"),
        (5, "two more words"),
    ]
    rows += [
        (6, " ".join(words)),
        (7, " ".join(words[:84])),
        (8, " ".join(words[21:])),
        (9, long_text),
        (9, long_text),
    ]
    rows += [(500, "second text"), (500, "first text"), (500, "third text")]
    rows += [
        (10, replace_random_words(long_text, 0, 100)),
        *[(doc_id, "hot copy") for doc_id in range(11, 400)],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        5,
        6,
        8,
        9,
        11,
        500,
    ]
    assert collect_sorted_rows(deduplicated_df.filter("doc_id = 500"), "text") == [
        ("first text",)
    ]
