import random
import re

import numpy as np
import pytest
import xxhash

from askframe.llm import popcount_grid
from askframe.llm.popcount_grid import Embedding, connect_fingerprints
from askframe.llm.queries import fingerprint_components
from askframe.llm.simhash import simhash_components
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def signed(number):
    return number - (number >> 63 << 64)


def reference_components(fingerprints, labels, radius=4):
    """Return the minimum label in each fingerprint's connected component, using all-pairs Hamming distances."""
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    is_near = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while (
        (min_labels := np.where(is_near, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def flip_random_bits(rng, number, num_bits, positions=range(64)):
    return number ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def test_fingerprint_components_match_all_pairs_reference(spark):
    ids, texts = zip(
        *(
            (row["doc_id"], row["text"])
            for row in read_sample_table("documents", "sf0.01")
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = sorted(
        zip(
            ids,
            (f"{number:016x}" for number in fingerprints),
            reference_components(fingerprints, ids),
        )
    )
    assert (
        collect_sorted_rows(fingerprint_components(spark, sample_dir("sf0.01")))
        == expected
    )
    assert len({row[2] for row in expected}) < len(set(fingerprints))


@pytest.mark.parametrize(
    "embedding", [Embedding(), Embedding(1), Embedding(3, 4), Embedding(5, 8)]
)
@pytest.mark.parametrize("extra_groups", [0, 1, 3])
def test_fingerprints_within_radius_share_a_cell_in_any_grid_family(
    spark, embedding, extra_groups
):
    rng = random.Random(4)
    probes = list(embedding.probes(embedding.radius + extra_groups))
    originals = [rng.getrandbits(64) for _ in range(1500)]
    neighbors = [
        flip_random_bits(rng, original, rng.choice([1, *[embedding.radius] * 4]))
        for original in originals
    ]
    points = [
        embedding.points(np.array(side, np.uint64)).view(np.int64).tolist()
        for side in (originals, neighbors)
    ]
    left_df, right_df = (
        popcount_grid._assign_to_cells(
            make_df(spark, enumerate(side), "pair int, point long"), probes
        )
        for side in points
    )
    matched_df = left_df.join(right_df, ["pair", "cell"]).filter(
        left_df.is_host | right_df.is_host
    )
    assert matched_df.select("pair").distinct().count() == len(originals)


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_point_distance_equals_manhattan_distance_of_segment_popcounts(segment_bits):
    fingerprints = np.random.default_rng(5).integers(0, 2**64, 200, np.uint64)
    counts = (
        np.unpackbits(fingerprints.view(np.uint8))
        .reshape(len(fingerprints), -1, segment_bits)
        .sum(axis=2, dtype=int)
    )
    points = Embedding(segment_bits=segment_bits).points(fingerprints)
    manhattan = np.abs(counts[:, None] - counts).sum(axis=2)
    assert (np.bitwise_count(points[:, None] ^ points) == manhattan).all()
    assert (manhattan <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)).all()


def test_probe_count_grows_with_corpus_size():
    probe_counts = [
        len(Embedding().cheapest_probes(10**power)) for power in (3, 6, 8, 10)
    ]
    assert probe_counts == sorted(set(probe_counts)) and probe_counts[-1] < 1000


@pytest.mark.parametrize("tile_points", [12, 2048])
def test_skewed_cells_preserve_connectivity(spark, monkeypatch, tile_points):
    monkeypatch.setattr(popcount_grid, "_REACH_GROWTH", 4)
    rng = random.Random(6)
    center, chain = rng.getrandbits(64), [2**63]
    for step in range(40):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step == 20 else 4))
    cluster = [
        flip_random_bits(rng, center, rng.randrange(9), range(0, 64, 2))
        for _ in range(500)
    ]
    # These fingerprints all map to the same point, but few pairs are within the Hamming radius.
    collisions = [
        sum(rng.choice([1, 2] if axis < 14 else [1]) << 2 * axis for axis in range(32))
        for _ in range(150)
    ]
    fingerprints = list({*cluster, *chain, *collisions, 0, 15, 2**64 - 1})
    nodes = list(map(signed, fingerprints))
    expected = sorted(
        (node, root)
        for node, root in zip(nodes, reference_components(fingerprints, nodes))
        if root < node
    )
    assert (
        collect_sorted_rows(
            connect_fingerprints(
                make_df(spark, zip(nodes), "node long"), Embedding(), tile_points
            )
        )
        == expected
    )


def test_simhash_components_handles_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  WORDS"),
        (4, "Two  WORDS"),
        (5, "two\vwords"),
        (5, "É\xa0é\x1cone two three four"),
        (None, "two words"),
        (None, "only this row has no id at all"),
        (7, long_text),
        (6, replace_random_words(long_text, 1, 20)),
    ]
    labeled_rows = zip(rows, [1, 1, 1, 4, 4, 4, 5, 4, None, 6, 6])
    actual = simhash_components(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (doc_id, signed(plain_fingerprint(text)), component)
        for (doc_id, text), component in labeled_rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
