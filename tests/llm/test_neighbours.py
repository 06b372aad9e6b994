import math

import numpy as np
import pytest

from askframe.llm.cross_polytope import Tables, hadamard_transform
from askframe.llm.neighbours import SearchConfig, exact_neighbours, nearest_neighbours
from askframe.llm.queries import embedding_neighbours
from tests.llm.corpora import read_sample_table, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, sample_dir


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def recall(result_rows: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    """Validate the ranks, ordering and distances in the results, then return recall@10."""
    assert [row[:2] for row in result_rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    hits = 0
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, _, ids, scores = zip(*result_rows[10 * i : 10 * i + 10])
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(result_rows)


def test_hadamard_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(40, 5))
    tables = Tables(count=2, bits=6, centre=np.zeros(5), radius=2.0, seed=0)
    probes = tables.probes(vectors, 1, 64)
    assert np.array_equal(probes[:, 0], tables.buckets(vectors)[:, 1])
    assert (np.sort(probes) == np.arange(64)).all()


@pytest.mark.parametrize("shape", ["even", "clusters", "lengths", "hot"])
def test_recall_holds_for_unsampled_queries(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    if shape == "clusters":
        vectors += 50 + 6 * rng.normal(size=(20, 24))[rng.integers(20, size=3000)]
    if shape == "lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    if shape == "hot":
        vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        search=SearchConfig(cell_rows=300, sample_queries=40),
    )
    assert recall(collect_sorted_rows(result_df), vectors, range(0, 3000, 10)) >= 0.9


def test_heavily_duplicated_vectors_return_exact_neighbours(spark):
    df = spark.range(200_000).selectExpr(
        "id AS vec_id", "array(1D, double(id % 3), 2D) AS embedding"
    )
    result_df = nearest_neighbours(
        df.union(df.filter("vec_id < 9")), df.filter("vec_id % 20 = 0")
    )
    expected_ids = {
        query_id: [n for n in range(query_id % 3, 33, 3) if n != query_id][:10]
        for query_id in range(0, 200_000, 20)
    }
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, n, 0)
        for query_id in expected_ids
        for rank, n in enumerate(expected_ids[query_id], 1)
    ]


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in read_sample_table("embeddings", "sf0.1")]
    )
    result_rows = collect_sorted_rows(embedding_neighbours(spark, sample_dir("sf0.1")))
    assert recall(result_rows, vectors, range(0, len(vectors), 100)) >= 0.9


def test_exact_search_has_full_recall_with_small_blocks(spark):
    vectors = np.random.default_rng(2).integers(1, 4, size=(90, 4)).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert (
        recall(
            collect_sorted_rows(
                exact_neighbours(df, df, search=SearchConfig(cell_rows=16))
            ),
            vectors,
            range(90),
        )
        == 1
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (4, [1, 0]),
        (5, [-99, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id = 0 OR vec_id >= 10"),
        search=SearchConfig(target_recall=0),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 4, 0),
        (0, 2, 2, 1),
        (0, 3, 3, 1),
        (0, 4, 5, 100),
    ]
    assert nearest_neighbours(df, df.limit(0)).isEmpty()


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    df = embeddings(
        spark,
        [
            (0, [1, 0]),
            (1, [1, 2]),
            (2, [1, 3]),
            (100, [1, 0, 0]),
            (101, [1, 0, 4]),
            (200, [5]),
        ],
    )
    result_df = nearest_neighbours(df, df.filter("vec_id % 100 = 0"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2),
        (0, 2, 2, 3),
        (100, 1, 101, 4),
    ]
