"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import itertools
import random
import re

import pyarrow as pa

from askframe.llm.decontamination import count_leaks, drop_contaminated, find_leaks
from askframe.llm.queries import benchmark_leaks
from askframe.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the old market and meets {1} there. "
    "If {2} then walks another {4} {6} along the river, how far has she walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", "Ben", "Ada", 3, 12, "miles", "miles"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "what is the capital of Peru?"),
    (3, "yes or no"),
    (4, None),
    (5, ""),
    (None, random_text(9, 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def test_numbers_names_and_units_become_typed_placeholders():
    tokens = tokenize(
        pa.array(
            [
                "The ship Nora costs $1,200.50, weighs 3kg$$$ 7",
                "miles of two Hours",
                None,
            ]
        )
    )
    assert tokens.kind.tolist() == [
        *[WORD, WORD, NAME, WORD, UNIT, NUMBER, WORD, NUMBER, UNIT, UNIT, NUMBER],
        *[WORD, WORD, NUMBER, UNIT],
    ]
    assert tokens.text.tolist() == [0] * 11 + [1] * 4


def test_detects_changed_parameters_when_slots_are_consistent(spark):
    passages = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", " ##\n"),
        QUESTION_TEMPLATE.format("Zoë", "Kim", "Zoë", "4.5", "twenty", "km", "km"),
        QUESTION_TEMPLATE.format("Zoë", "Kim", "Zoë", 7, 7, "km", "km").replace(
            "there.", "there, as you know."
        ),
        " ".join(ORIGINAL_QUESTION.split()[5:18]),
        "So what is the capital of Chad",
        QUESTION_TEMPLATE.format("Zoë", "Kim", "Lee", 4, 5, "km", "km"),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", "Zoë", 4, 5, "km", "km"),
        QUESTION_TEMPLATE.format("Zoë", "Kim", "Zoë", 4, 5, "km", "hours"),
        " ".join(ORIGINAL_QUESTION.split()[5:17]),
        "yes or no",
        QUESTION_TEMPLATE.format("Zoë", "Kim", "Lee", 4, 5, "km", "hours").replace(
            "there.", "there too."
        ),
    ]
    docs = documents(
        spark,
        [
            (n, f"{random_text(n, 50)} {passage} {random_text(-n, 50)}")
            for n, passage in enumerate(passages)
        ],
    )
    assert collect_sorted_rows(
        find_leaks(docs, benchmark(spark)),
        "doc_id",
        "item_id",
        "verbatim",
        "changed_slots",
    ) == [
        (0, 1, True, 0),
        (1, 1, True, 0),
        (2, 1, False, 7),
        (3, 1, False, 7),
        (4, 1, True, 0),
        (5, 2, False, 1),
    ]


def test_detects_random_parameters_iff_slot_mapping_is_one_to_one(spark):
    rng, rows, expected = random.Random(0), [], []
    old_params = ("Ada", "Ben", "Ada", 3, 12, "miles", "miles")
    for doc_id in range(300):
        passages, has_leak = [], False
        for _ in range(rng.choice([1, 1, 2])):
            new_params = (
                *rng.choices(["Zoë", "Kim"], k=3),
                *rng.choices([5, 6], k=2),
                *rng.choices(["km", "km", "hours"], k=2),
            )
            slot_pairs = itertools.combinations(range(len(old_params)), 2)
            has_leak |= all(
                (
                    new_params[i] == new_params[j]
                    if old_params[i] == old_params[j]
                    else j > 2 or new_params[i] != new_params[j]
                )
                for i, j in slot_pairs
            )
            passages.append(
                QUESTION_TEMPLATE.format(*new_params).replace(
                    "there", rng.choice(["there", "there too", "there as well"])
                )
            )
        rows.append((doc_id, " ".join([random_text(doc_id, 9), *passages])))
        expected += [(doc_id,)] * has_leak
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, rows), benchmark(spark)), "doc_id"
        )
        == expected
        and len(expected) > 30
    )


def test_detects_item_with_repeated_template(spark):
    template = "then the keeper puts {} more apples into the basket of {}."
    item, variant = (
        " ".join(map(template.format, numbers, names))
        for numbers, names in [("123", "BCD"), ("789", "XYZ")]
    )
    assert collect_sorted_rows(
        find_leaks(documents(spark, [(1, variant)]), benchmark(spark, [(7, item)]))
    ) == [(1, 7, 1.0, False, 6)]


def test_handles_edge_case_rows(spark):
    first_fragment = ORIGINAL_QUESTION[:50]
    second_fragment = ORIGINAL_QUESTION[50:95]
    expected_rows = [
        (None, ORIGINAL_QUESTION),
        (1, None),
        (2, ""),
        (3, first_fragment),
        (4, second_fragment),
        (4, second_fragment),
        (5, random_text(9, 20)),
    ]
    contaminated_rows = [
        (6, f"{random_text(0, 150_000)} {ORIGINAL_QUESTION}"),
        *[(7, f"{ORIGINAL_QUESTION} " * 50)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, expected_rows + contaminated_rows)
    ).coalesce(1)
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS * 2))
    assert (
        clean_docs.columns == docs.columns
        and collect_sorted_rows(clean_docs, "doc_id", "text") == expected_rows
    )
    assert find_leaks(docs, benchmark(spark, [])).isEmpty()


def test_shared_passage_does_not_cause_join_explosion(spark):
    instruction = "read the passage below with care and then choose the answer that best completes it"
    items = benchmark(
        spark, [(n, f"{instruction} {random_text(-n - 1, 15)}") for n in range(2000)]
    )
    excerpts = [instruction, " ".join(instruction.split()[:12])]
    docs = documents(
        spark,
        [(n, f"{random_text(n, n % 9)} {excerpts[n % 2]}") for n in range(30_000)],
    )
    assert collect_sorted_rows(count_leaks(docs, items)) == [
        (n, 2000, 0.5) for n in range(0, 30_000, 2)
    ]


def test_same_ngrams_with_different_gaps_are_scored_separately(spark):
    words = random_text("item", 40).split()
    gapped_text = " gap ".join(" ".join(words[start : start + 8]) for start in range(6))
    docs = documents(
        spark,
        [
            (1, " ".join(words[:13])),
            (2, gapped_text),
            (3, " ".join(["so", *words[:13]])),
        ],
    )
    leaks = find_leaks(docs, benchmark(spark, [(7, " ".join(words))]))
    assert collect_sorted_rows(leaks) == [
        (doc_id, 7, 13 / 40, True, 0) for doc_id in (1, 3)
    ]


def test_sample_corpus_leaks_match_substring_search(spark):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(row["text"]) for row in read_sample_table("benchmark", "sf0.01")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_table("documents", "sf0.01")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, sample_dir("sf0.01")), "doc_id", "contaminated"
        )
        == expected
    )
