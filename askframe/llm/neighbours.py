"""Approximate nearest neighbour search using multiprobe cross-polytope LSH with exact reranking.

Each hash table's buckets are grouped into cells of bounded size. A vector is assigned to one cell per table, and a
query to the cells of the buckets it probes, so neither side is broadcast. Skewed cells are salted on both sides, and
every vector partition is compared with every query partition. Each comparison returns only the top k per query.

Identical vectors have the same distance to any query, and ties are broken by the smaller id. Indexing only the first
few copies therefore gives the same results, and additional duplicates add no query cost.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from askframe.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    owners,
    concat_ranges,
    find_runs,
    to_numpy,
)
from askframe.llm.cross_polytope import Tables
from askframe.operators.frames import union_all
from askframe.operators.ranking import top_per_group
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_HASH_BATCH_SIZE = 512
_PROBE_BATCH_SIZE = 1 << 14
_MIN_BITS = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """LSH index and search settings.

    The index has ``tables`` hash tables with about ``bucket_rows`` vectors per bucket and ``cell_rows`` per task. The
    hashes are centred on a sample of ``sample_rows`` vectors. The probe count is tuned to reach ``target_recall``
    against the brute-force neighbours of ``sample_queries`` queries, then used for every query.
    """

    tables: int = 10
    bucket_rows: int = 64
    cell_rows: int = 8192
    sample_rows: int = 1000
    sample_queries: int = 64
    target_recall: float = 0.97
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision Euclidean distance between
    the original vectors. Ties are broken by the smaller id, and a query never matches its own id. Queries with fewer
    than ``k`` results fall back to brute-force search, so they get as many as are available.

    Rows are skipped if the id is null, or the vector is null, all zeros or has a null or non-finite component. Vectors
    of different dimensions cannot be compared, so each dimension is searched separately. Duplicate rows count once,
    and other columns are ignored. If either input is empty, the result is empty.
    """
    return union_all(
        _search_approximate(*inputs, k, search)
        for inputs in _split_by_dimension(vectors, queries)
    )


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find exact neighbours by blockwise brute force, as ground truth for the recall of ``nearest_neighbours``."""
    return union_all(
        _search_exact(*inputs, k, search)
        for inputs in _split_by_dimension(vectors, queries)
    )


def _search_approximate(
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    k: int,
    search: SearchConfig,
) -> DataFrame:
    if not num_vectors:
        return _search_exact(vectors, queries, num_vectors, k, search)
    tables = _fit_tables(vectors, num_vectors, search)
    index = snapshot(
        _limit_duplicate_vectors(vectors, k).withColumn("buckets", _buckets(tables))
    )
    num_probes = _tune_probe_count(index, queries, tables, num_vectors, k, search)

    num_cells = math.ceil(num_vectors / search.cell_rows)
    entries = index.select(
        "id", "vector", posexplode("buckets").alias("table", "bucket")
    )
    entries = entries.withColumn(
        "cell", col("table").cast("long") * num_cells + col("bucket") % num_cells
    ).drop("table")
    query_probes = snapshot(
        _assign_query_probes(queries, tables, num_probes, num_cells)
    ).join(queries, "id")
    results = snapshot(_search_cells(entries, query_probes, k, search))
    fallback_queries = snapshot(
        queries.join(
            results.filter(col("rank") == k).selectExpr("query_id AS id"), "id", "anti"
        )
    )
    if fallback_queries.isEmpty():
        return results
    complete_results = results.join(
        fallback_queries, results["query_id"] == fallback_queries["id"], "anti"
    )
    return complete_results.union(
        _search_exact(index, fallback_queries, num_vectors, k, search)
    )


def _split_by_dimension(
    vectors: DataFrame, queries: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """For each query dimension, yield the valid vectors and queries (``id``, ``vector``) and the vector count."""

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
        valid_rows = df.filter(
            is_finite
            & exists("embedding", lambda x: x != 0)
            & col("vec_id").isNotNull()
        )
        return valid_rows.select(
            col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
        )

    valid_vectors = select_valid_vectors(vectors)
    valid_queries = snapshot(select_valid_vectors(queries).distinct())
    dim_col = size("vector").alias("length")
    counts = (
        valid_vectors.groupBy(dim_col)
        .count()
        .join(valid_queries.select(dim_col).distinct(), "length")
    )
    for dim, num_vectors in counts.collect() or [(0, 0)]:
        yield valid_vectors.filter(dim_col == dim), valid_queries.filter(
            dim_col == dim
        ), num_vectors


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, so the top ``k`` remain after excluding a query's own id."""
    keyed = vectors.withColumn(
        "digest", array(*(xxhash64(lit(seed), "vector") for seed in range(2)))
    )
    ranked = top_per_group(
        keyed.select("digest", "id").distinct(), ["digest"], ["id"], k + 1
    )
    cutoffs = snapshot(
        ranked.filter(col("position") == k + 1).selectExpr("digest", "id AS last_id")
    )
    with_cutoffs = keyed.join(broadcast_if_small(cutoffs), "digest", "left")
    return with_cutoffs.filter("last_id IS NULL OR id <= last_id").select(
        *vectors.columns
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        to_numpy(pc.list_flatten(vectors)).astype(np.float64).reshape(len(vectors), -1)
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return vectors.orderBy(xxhash64(lit(seed), "id"), "vector").limit(sample_size)


def _fit_tables(vectors: DataFrame, num_vectors: int, search: SearchConfig) -> Tables:
    sample = np.unique(
        _to_matrix(
            _sample_vectors(vectors, search.sample_rows, search.seed).toArrow()[
                "vector"
            ]
        ),
        axis=0,
    )
    centre = np.median(sample, axis=0)
    radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
    bits = max(math.ceil(math.log2(num_vectors / search.bucket_rows)), _MIN_BITS)
    return Tables(search.tables, bits, centre, radius, search.seed)


def _buckets(tables: Tables) -> Column:
    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _to_matrix(vectors), math.ceil(len(vectors) / _HASH_BATCH_SIZE)
        )
        return matrix_to_list_array(
            np.concatenate([tables.buckets(chunk) for chunk in chunks])
        )

    return hash_vectors("vector")


def _tune_probe_count(
    index: DataFrame,
    queries: DataFrame,
    tables: Tables,
    num_vectors: int,
    k: int,
    search: SearchConfig,
) -> int:
    """Find the smallest probe count per table, in 25% increments, that reaches the target recall on a query sample."""
    sample = snapshot(_sample_vectors(queries, search.sample_queries, search.seed))
    nearest = _search_exact(index, sample, num_vectors, k, search).join(
        sample.withColumnRenamed("id", "query_id"), "query_id"
    )
    # Safe to broadcast: sampling limits ``nearest`` to ``sample_queries * k`` rows.
    ground_truth = (
        index.selectExpr("id AS vec_id", "buckets")
        .join(broadcast(nearest), "vec_id")
        .distinct()
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    query_vectors, query_indices = np.unique(
        _to_matrix(ground_truth["vector"]), axis=0, return_inverse=True
    )
    true_buckets, num_probes = np.array(ground_truth["buckets"].to_pylist()), 1
    while True:
        hits = (
            tables.probes(query_vectors, table, num_probes)[query_indices]
            == true_buckets[:, [table]]
            for table in range(tables.count)
        )
        recall = np.any([hit.any(axis=1) for hit in hits], axis=0).mean()
        if recall >= search.target_recall or num_probes >= 1 << tables.bits:
            log.info(
                "Probing %d of %d buckets gives the sample a recall of %.3f",
                num_probes,
                1 << tables.bits,
                recall,
            )
            return num_probes
        num_probes = math.ceil(1.25 * num_probes)


def _assign_query_probes(
    queries: DataFrame, tables: Tables, num_probes: int, num_cells: int
) -> DataFrame:
    """Return one row per query ``id`` and probed ``cell``, with the ``buckets`` to probe in that cell."""

    def probe_table(query_batch: pa.RecordBatch, table: int) -> pa.RecordBatch:
        buckets = tables.probes(_to_matrix(query_batch["vector"]), table, num_probes)
        query_cell_keys = (
            np.arange(len(buckets))[:, None] * num_cells + buckets % num_cells
        ).ravel()
        order = np.argsort(query_cell_keys)
        starts, lengths = find_runs(query_cell_keys[order])
        query_indices, cells = np.divmod(query_cell_keys[order[starts]], num_cells)
        bucket_lists = to_list_array(buckets.ravel()[order], lengths)
        return pa.record_batch(
            {
                "id": query_batch["id"].take(query_indices),
                "cell": table * num_cells + cells,
                "buckets": bucket_lists,
            }
        )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(_PROBE_BATCH_SIZE // num_probes, 1)
        for batch in batches:
            for start in range(0, len(batch), step):
                yield from (
                    probe_table(batch[start : start + step], table)
                    for table in range(tables.count)
                )

    return queries.mapInArrow(probe_batches, "id long, cell long, buckets array<long>")


def _search_exact(
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    k: int,
    search: SearchConfig,
) -> DataFrame:
    """Run a brute-force search by probing every cell of a single table with one bucket per cell."""
    num_cells = max(math.ceil(num_vectors / search.cell_rows), 1)
    bucket = lit(0).cast("long")
    entries = vectors.select(
        "id",
        "vector",
        bucket.alias("bucket"),
        pmod(F.hash("id"), num_cells).alias("cell"),
    )
    all_cells = explode(sequence(lit(0), lit(num_cells - 1))).alias("cell")
    return _search_cells(
        entries,
        queries.select("id", "vector", array(bucket).alias("buckets"), all_cells),
        k,
        search,
    )


def _search_cells(
    entries: DataFrame, query_probes: DataFrame, k: int, search: SearchConfig
) -> DataFrame:
    def count_salts(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / (2 * search.cell_rows)).alias(salt_col)
        )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = df.join(salt_counts, "cell").withColumn(
            salt_col, pmod(xxhash64("id"), col(salt_col))
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )

    salt_counts = broadcast_if_small(
        snapshot(
            count_salts(entries, "row_piece").join(
                count_salts(query_probes, "query_piece"), "cell"
            )
        )
    )
    sides = salt_and_replicate(entries, "row_piece", "query_piece"), salt_and_replicate(
        query_probes, "query_piece", "row_piece"
    )
    entry_groups, query_groups = (
        side.toDF(*side.columns).groupBy("cell", "row_piece", "query_piece")
        for side in sides
    )
    nearest = (
        entry_groups.cogroup(query_groups)
        .applyInArrow(lambda left, right: _rerank(left, right, k), _NEIGHBOURS_SCHEMA)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _rerank(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest vectors from its probed buckets, by exact distance."""
    result_ids = [np.zeros(0, np.int64)]
    result_scores = [np.zeros(0)]
    if len(entries) and len(queries):
        entries = entries.sort_by([("bucket", "ascending"), ("id", "ascending")])
        entries = entries.take(find_runs(to_numpy(entries["id"]))[0])
        ids = to_numpy(entries["id"])
        buckets = to_numpy(entries["bucket"])
        vectors = _to_matrix(entries["vector"])
        for query_id, query, probed in zip(
            to_numpy(queries["id"]),
            _to_matrix(queries["vector"]),
            to_numpy(queries["buckets"]),
        ):
            starts = buckets.searchsorted(probed)
            candidates = concat_ranges(
                starts, buckets.searchsorted(probed, "right") - starts
            )
            candidates = candidates[ids[candidates] != query_id]
            scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            nearest = np.lexsort((ids[candidates], scores))[:k]
            result_ids.append(ids[candidates[nearest]])
            result_scores.append(scores[nearest])
    query_indices = owners(
        np.array([len(neighbour_ids) for neighbour_ids in result_ids[1:]], int)
    )
    nearest = {
        "vec_id": np.concatenate(result_ids),
        "score": np.concatenate(result_scores),
    }
    return pa.table({"query_id": queries["id"].take(query_indices), **nearest})
