import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from askframe.llm.induced_sorting import permuted_lcp, suffix_array
from askframe.llm.queries import repeated_passages
from askframe.llm.repeats import PartitionConfig, remove_duplicate_substrings
from tests.llm.corpora import (
    documents,
    replace_random_words,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abaab" * 5, b"\x00", b"\xff"]),
    min_size=1,
    max_size=80,
)


def reference_repeats(
    rows: list[tuple[int | None, str | None]], width: int
) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[start : start + width], doc_id)

    results = []
    for doc_id, data in texts:
        removed_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + width]] < doc_id
            ):
                removed_mask[start : start + width] = [True] * width
        boundaries = [
            pos
            for pos, (prev, curr) in enumerate(
                itertools.pairwise([False, *removed_mask, False])
            )
            if prev != curr
        ]
        spans = [
            {"start": start, "stop": stop}
            for start, stop in itertools.batched(boundaries, 2)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES.map(b"".join) | st.binary(min_size=1))
@example(random_text(0, 1500, vocabulary=40).encode() * 2)
def test_suffix_array_and_lcp_match_naive_sort(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    assert suffixes.tolist() == expected
    expected_lcp = [0] + [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in itertools.pairwise(expected)
    ]
    assert (
        permuted_lcp(np.frombuffer(data, np.uint8), suffixes)[suffixes].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(
    "width, layout",
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(9000, 3, 12)),
        (50, PartitionConfig(30_000, 0, 0)),
        (9, PartitionConfig(20_000, 5, 40)),
    ],
)
def test_removal_matches_brute_force_for_any_partitioning(spark, width, layout):
    rng = random.Random(width)
    article = random_text("article", 1500)
    footer = random_text("footer", 25)
    texts = [
        article,
        article,
        *(replace_random_words(article, n, 20) for n in range(4)),
        None,
        "",
        "short",
        footer[:49],
        footer[:50],
    ]
    texts += [
        f"{random_text(n, 20)} {footer} {random_text(-n, n % 3)}" + footer * (n % 3)
        for n in range(1, 40)
    ]
    texts += ["ab" * 6000, "ba" * 5000, "z" * 49, "z" * 9000, "z" * 51]
    texts += ["é" * 30 + "è", "é" * 40, "\0" * 60, "\0" * 70]
    texts += ["".join(rng.choices(["x" * 20, "y" * 17, "é"], k=30)) for _ in range(30)]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    rows += [
        (None, article),
        *[(-(2**63), random_text("twice", 30))] * 2,
        (2**63 - 1, random_text("twice", 40)),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), width, layout
    )
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        reference_repeats(rows, width), key=repr
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(None, "a" * 99)],
        [(1, None)],
        [(1, "a" * 30), (2, "b" * 30), (3, "a" * 30 + "b" * 30)],
    ],
)
def test_matches_never_cross_document_boundaries(spark, rows):
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows)), "removed"
    ) == [([],)] * len(rows)


def test_handles_anchor_key_collisions_in_large_block(spark):
    text = random.Random(0).randbytes(1_500_000).hex()
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, text), (2, f"<{text}>")])
    )
    assert collect_sorted_rows(result_df.filter("doc_id = 2"), "removed", "kept") == [
        ([{"start": 1, "stop": 3_000_001}], b"<>")
    ]


def test_repeated_passages_match_brute_force_on_sample_corpus(spark):
    expected = reference_repeats(
        [(row["doc_id"], row["text"]) for row in read_sample_table("documents")], 50
    )
    assert collect_sorted_rows(repeated_passages(spark, sample_dir("sf0.001"))) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected
    ]
