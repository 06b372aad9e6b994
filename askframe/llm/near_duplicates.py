"""Cluster near-duplicate documents with BagMinHash LSH, verifying candidates against their shingle multisets.

Two texts are candidates if they share an LSH bucket (a signature band), and are linked if their weighted Jaccard
similarity meets the threshold. Clusters are the connected components of the resulting graph. Buckets are not capped,
but their pairs are never materialized. Instead, texts are partitioned into tiles of bounded size, and tiles are
compared in tasks that return only the edges needed to connect them:

1. Exact duplicates are reduced to one text. Texts with the same lowest-id neighbour share tiles, and each tile is
   compared with that neighbour. This connects a group of near duplicates of any size in linear time.
2. A common passage can skew a bucket with otherwise dissimilar texts. A lossless prefix filter replaces such buckets
   with one bucket per rare shingle, so texts that share only the passage no longer share a bucket.
3. If a bucket still spans several clusters, the texts outside its largest cluster are outliers. Their tiles are
   compared with all other tiles in the bucket. This finds every remaining edge in O(outliers * bucket size).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    mode,
    octet_length,
    pmod,
    sha1,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from askframe.functions.identity import row_hash
from askframe.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    sum_segments,
    concat_ranges,
    slice_texts_by_bytes,
    to_numpy,
)
from askframe.llm.bag_minhash import (
    Bags,
    hash_bands,
    build_shingle_bags,
    compute_signatures,
)
from askframe.llm.columns import (
    ROW_COLUMN,
    unpack_row,
    use_small_batches,
    sanitize_utf8,
    pack_row,
)
from askframe.llm.components import connected_components
from askframe.operators.ranking import first_per_group
from askframe.sources.scratch import brief_snapshot, snapshot
from askframe.sources.tables import broadcast_if_small

TILE_BYTES = 1 << 20

# Each text counts as at least this many bytes, which bounds a tile's row count as well as its size.
_MIN_TEXT_BYTES = 2048
_TILES_PER_PAGE = 1024

# When a bucket contains more cluster roots than this, counting shingles is cheaper than comparing texts.
_CROWD_CLASSES = 128
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. Signatures have ``bands`` bands of ``band_size`` components each.

    With the defaults, the false negative rate is 5 per million at the threshold and negligible at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and shingles and bands must not be empty"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id``, with the smallest id in its near-duplicate cluster as ``class_id``.

    Words are split on whitespace and compared case-insensitively. A text shorter than a shingle forms a single shingle.
    A text without words matches only exact duplicates, and null is treated as empty text. Rows that share an id count
    as one document with all of their texts, and rows with a null id are dropped. Texts of any length are compared in
    full, other columns are ignored, and empty input gives an empty result.
    """
    return _assign_clusters(docs, similarity, tile_bytes).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, that with the smallest id. Null-id rows cannot be clustered and are kept.

    Among rows that share an id, the one whose text sorts first is kept, and ties are broken deterministically.
    """
    clusters = _assign_clusters(docs, similarity, TILE_BYTES)
    duplicates = clusters.where("class_id < doc_id OR copies > 1").select(
        col("doc_id").alias("id"), "class_id"
    )
    ids = broadcast_if_small(duplicates)
    is_root = duplicates["class_id"] == duplicates["id"]
    root_rows = docs.join(ids, (docs["doc_id"] == ids["id"]) & is_root, "semi").select(
        "doc_id", pack_row(docs)
    )
    deduplicated = unpack_row(
        first_per_group(
            root_rows, ["doc_id"], [f"{ROW_COLUMN}.text", row_hash(col(ROW_COLUMN))]
        ),
        {},
    )
    return docs.join(ids, docs["doc_id"] == ids["id"], "anti").union(deduplicated)


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` with its cluster (``class_id``) and row count (``copies``)."""
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), sanitize_utf8().alias("text")
    ).dropna()
    size = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("size")
    signed = texts.select(
        "node",
        unhex(sha1("text")).alias("digest"),
        size,
        _buckets(similarity).alias("buckets"),
    )
    with brief_snapshot(signed) as signed:
        exact_edges = _link_exact_duplicates(signed)
        members = _get_bucket_members(
            signed.join(broadcast_if_small(exact_edges), ["node", "digest"], "anti")
        )
        near_edges = _link_bucket_members(members, texts, similarity, tile_bytes)
        roots = connected_components(
            near_edges.union(exact_edges.select("node", "root"))
        )
        rows = (
            signed.groupBy("node")
            .agg(count("*").alias("copies"))
            .join(roots, "node", "left")
        )
        return snapshot(
            rows.selectExpr(
                "node AS doc_id", "coalesce(root, node) AS class_id", "copies"
            )
        )


def _buckets(similarity: SimilarityConfig) -> Column:
    def hash_slice(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        signatures = compute_signatures(
            bags, similarity.bands * similarity.band_size, similarity.seed
        )[bags.sizes > 0]
        return to_list_array(
            hash_bands(signatures, similarity.bands).ravel(),
            (bags.sizes > 0) * similarity.bands,
        )

    @arrow_udf("array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_slice(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
        )

    return hash_texts("text")


def _link_exact_duplicates(signed: DataFrame) -> DataFrame:
    """Link each duplicate ``node`` to the smallest node (``root``) with the same text ``digest``."""
    shared_digests = _find_shared_keys(signed, "digest")
    return snapshot(
        signed.select("node", "digest")
        .join(shared_digests, "digest")
        .where("root < node")
    )


def _get_bucket_members(deduplicated: DataFrame) -> DataFrame:
    """Return the ``node`` and ``size`` of each member of a shared ``bucket``, with its smallest node as ``root``."""
    entries = deduplicated.select("node", "size", explode("buckets").alias("bucket"))
    return snapshot(entries.join(_find_shared_keys(entries, "bucket"), "bucket"))


def _find_shared_keys(entries: DataFrame, key: str) -> DataFrame:
    """Find keys with multiple nodes, with the smallest as ``root``. Materialized so joins can split skewed keys."""
    node_ranges = entries.groupBy(key).agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    return broadcast_if_small(snapshot(node_ranges.where("root < last").drop("last")))


def _link_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return enough edges from a ``node`` to a smaller ``root`` to connect all near duplicates that share a bucket."""
    nodes = members.groupBy("node").agg(
        F.min("root").alias("near"),
        F.max("size").alias("size"),
        collect_set("bucket").alias("buckets"),
    )
    tiled = _assign_tiles(nodes, tile_bytes)
    ids = broadcast_if_small(snapshot(tiled.select("node")))
    candidates = (
        texts.join(ids, "node", "semi")
        .distinct()
        .join(tiled.select("node", "buckets"), "node")
    )
    with brief_snapshot(candidates) as candidates:
        assignments = tiled.select(
            col("tile").alias("meeting"), explode(array("node", "near")).alias("node")
        )
        roots = connected_components(
            _compare_candidate_groups(
                assignments.distinct().withColumn("label", col("node")),
                candidates,
                similarity,
            )
        )
        labels = tiled.join(roots, "node", "left").select(
            "node", "tile", coalesce("root", "node").alias("label")
        )
        assignments = _stray_seats(
            _split_skewed_buckets(members.join(labels, "node"), candidates, similarity),
            tile_bytes,
        )
        return roots.union(
            snapshot(_compare_candidate_groups(assignments, candidates, similarity))
        )


def _assign_tiles(nodes: DataFrame, tile_bytes: int) -> DataFrame:
    """Add a ``tile`` column. Nodes with the same ``near`` value share a tile, or several if their size requires it."""
    observation = Observation()
    nodes = snapshot(nodes.observe(observation, F.sum("size").alias("size")))
    num_tiles = math.ceil((observation.get["size"] or 1) / tile_bytes)
    oversized_groups = (
        nodes.groupBy("near")
        .agg(ceil(F.sum("size") / tile_bytes).alias("pieces"))
        .where("pieces > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("pieces", lit(1)))
    tile = (pmod(xxhash64("near"), num_tiles) + salt) % num_tiles
    return nodes.join(
        broadcast_if_small(snapshot(oversized_groups)), "near", "left"
    ).select(*nodes.columns, tile.alias("tile"))


def _split_skewed_buckets(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace skewed buckets with prefix-filter buckets in which every near-duplicate pair still shares a bucket."""
    root_counts = members.groupBy("bucket").agg(
        count_if(col("node") == col("label")).alias("crowd")
    )
    skewed_buckets = snapshot(root_counts.where(col("crowd") > _CROWD_CLASSES))
    if skewed_buckets.isEmpty():
        return members
    flagged = members.join(broadcast_if_small(skewed_buckets), "bucket", "left")
    is_skewed = isnotnull("crowd")
    nodes = broadcast_if_small(
        snapshot(
            flagged.where(is_skewed).select("node", "size", "tile", "label").distinct()
        )
    )
    shingle_weights = _compute_shingle_weights(
        candidates.join(nodes, "node").select("node", "label", "text"), similarity
    )
    with brief_snapshot(shingle_weights) as shingle_weights:
        prefix_buckets = snapshot(
            _assign_prefix_buckets(shingle_weights, similarity.threshold)
        )
    return flagged.where(~is_skewed).unionByName(
        prefix_buckets.join(nodes, "node"), allowMissingColumns=True
    )


def _assign_prefix_buckets(shingle_weights: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``node`` a ``bucket`` for every shingle that could be the rarest it shares with a near duplicate.

    All rarer shingles must then be outside the intersection. At threshold t, they make up at most 1 - t of either
    text's weight, and at most (1 - t) / (1 + t) of the lower-weight text's. Shingles found in only one cluster cannot
    add edges and are ordered first.
    """
    spans_clusters = (F.min("label") < F.max("label")).alias("is_open")
    frequencies = (
        shingle_weights.groupBy("shingle")
        .agg(count("*").alias("texts"), spans_clusters)
        .where("is_open")
    )
    shared = shingle_weights.join(
        broadcast_if_small(snapshot(frequencies.drop("is_open"))), "shingle"
    )
    rarer_weight = (
        1
        - _ROUNDING_TOLERANCE
        - F.sum("share").over(
            Window.partitionBy("node", "bag").orderBy(desc("texts"), "shingle")
        )
    )
    prefixes = snapshot(
        shared.withColumn("rarer", rarer_weight).where(col("rarer") <= 1 - threshold)
    )
    fingerprint = array(F.min("bag"), bit_xor("bag")).alias("holders")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("rarer").alias("least"), spans_clusters, fingerprint
    )
    eligible = shingle_stats.where(
        col("is_open") & (col("least") <= (1 - threshold) / (1 + threshold))
    )
    # Shingles from the same passage occur in the same texts, so a single bucket covers them all.
    representatives = (
        eligible.groupBy("holders")
        .agg(F.min("shingle").alias("shingle"))
        .drop("holders")
    )
    return prefixes.join(
        broadcast_if_small(snapshot(representatives)), "shingle"
    ).selectExpr("node", "shingle AS bucket")


def _compute_shingle_weights(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per text (keyed by ``bag``) and distinct ``shingle``, with its normalized weight as ``share``."""
    keyed = texts.withColumn("bag", xxhash64("node", "text"))

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                bags = build_shingle_bags(
                    batch["text"][chunk], similarity.shingle_words
                )
                text_indices = owners(bags.sizes)
                totals = sum_segments(bags.weights, lengths_to_offsets(bags.sizes))
                rows = batch[chunk].drop_columns("text").take(text_indices)
                rows = rows.append_column("shingle", bags.elements.view(np.int64))
                yield rows.append_column("share", bags.weights / totals[text_indices])

    return keyed.mapInArrow(
        explode_shingles, "node long, label long, bag long, shingle long, share double"
    )


def _stray_seats(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign nodes to tile-pair groups (``meeting``) so each outlier is compared with every text in its buckets."""
    clusters = members.groupBy("bucket", "label").agg(
        count("*").alias("texts"),
        F.min("tile").alias("first_tile"),
        F.max("tile").alias("last_tile"),
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("texts", "label"))["label"].alias("main"),
        ((count("*") > 1) & (F.min("first_tile") < F.max("last_tile"))).alias(
            "is_open"
        ),
    )
    unresolved = members.join(
        broadcast_if_small(snapshot(buckets.where("is_open"))), "bucket"
    )
    unresolved = snapshot(
        unresolved.selectExpr(
            "bucket", "node", "size", "label", "main", "label <> main AS is_stray"
        )
    )

    # Tile outliers separately: the fewer tiles contain one, the fewer groups the other nodes are replicated to.
    tile_key = xxhash64(mode("main", deterministic=True), F.max("is_stray")).alias(
        "near"
    )
    tiles = _assign_tiles(
        unresolved.groupBy("node").agg(tile_key, F.max("size").alias("size")),
        tile_bytes,
    )
    tiled = snapshot(unresolved.join(tiles.select("node", "tile"), "node"))

    # Paginate each bucket's tiles to bound array length. Outliers pair with all tiles, others only with outlier tiles.
    pages = tiled.groupBy(
        "bucket", floor(col("tile") / _TILES_PER_PAGE).alias("page")
    ).agg(
        collect_set("tile").alias("tiles"),
        collect_set(when(col("is_stray"), col("tile"))).alias("strays"),
    )
    target_tiles = when(col("is_stray"), col("tiles")).otherwise(col("strays"))
    by_node_page = tiled.join(snapshot(pages), "bucket").groupBy(
        "node", "label", "tile", "page"
    )
    tile_pairs = by_node_page.agg(
        explode(array_distinct(flatten(collect_set(target_tiles)))).alias("other")
    )
    group_id = shiftleft(least("tile", "other"), 32) + greatest("tile", "other")
    return tile_pairs.select(group_id.alias("meeting"), "node", "label")


def _compare_candidate_groups(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    groups = assignments.join(candidates, "node").groupBy("meeting")
    return groups.applyInArrow(
        lambda group: _verify_candidates(group, similarity), "node long, root long"
    )


def _verify_candidates(group: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the labels of near-duplicate texts and map each replaced label to the smallest label in its component.

    Each text is compared only with later texts that share a bucket with it and aren't already connected to it.
    """
    bags = build_shingle_bags(group["text"], similarity.shingle_words)
    totals = sum_segments(bags.weights, lengths_to_offsets(bags.sizes))
    intersections = _BagIntersections(bags)
    bucket_index = _BucketIndex(group["buckets"].combine_chunks())
    labels = to_numpy(group["label"])
    roots = labels.copy()
    for i in range(len(group)):
        candidates = np.flatnonzero(bucket_index.later_than(i) & (roots != roots[i]))
        if len(candidates):
            overlap = intersections.between(i, candidates)
            matches = candidates[
                overlap / (totals[i] + totals[candidates] - overlap)
                >= similarity.threshold
            ]
            merged = np.append(roots[matches], roots[i])
            roots[np.isin(roots, merged)] = merged.min()
    return pa.table({"node": labels[roots < labels], "root": roots[roots < labels]})


class _BucketIndex:
    """Inverted index for finding the texts in a comparison group that share a bucket."""

    def __init__(self, buckets: pa.ListArray):
        counts = to_numpy(buckets.value_lengths())
        self._offsets, (self._buckets, _) = lengths_to_offsets(counts), pd.factorize(
            to_numpy(buckets.flatten())
        )
        self._sizes = np.bincount(self._buckets)
        self._starts, self._members = (
            lengths_to_offsets(self._sizes),
            owners(counts)[np.argsort(self._buckets)],
        )

    def later_than(self, text: int) -> np.ndarray:
        text_buckets = self._buckets[self._offsets[text] : self._offsets[text + 1]]
        shares_bucket = np.zeros(len(self._offsets) - 1, bool)
        shares_bucket[
            self._members[
                concat_ranges(self._starts[text_buckets], self._sizes[text_buckets])
            ]
        ] = True
        shares_bucket[: text + 1] = False
        return shares_bucket


class _BagIntersections:
    """Compute multiset intersection sizes. Elements that occur in only one bag are dropped up front."""

    def __init__(self, bags: Bags):
        codes, uniques = pd.factorize(bags.elements)
        is_shared = np.bincount(codes)[codes] > 1
        self._kinds = codes[is_shared]
        self._weights = bags.weights[is_shared]
        self._sizes = sum_segments(is_shared, lengths_to_offsets(bags.sizes))
        self._starts = lengths_to_offsets(self._sizes)
        self._own_weights = np.zeros(len(uniques), np.int64)

    def between(self, bag: int, others: np.ndarray) -> np.ndarray:
        bag_slice = slice(*self._starts[bag : bag + 2])
        other_indices = concat_ranges(self._starts[others], self._sizes[others])
        self._own_weights[self._kinds[bag_slice]] = self._weights[bag_slice]
        min_weights = np.minimum(
            self._own_weights[self._kinds[other_indices]], self._weights[other_indices]
        )
        self._own_weights[self._kinds[bag_slice]] = 0
        return sum_segments(min_weights, lengths_to_offsets(self._sizes[others]))
