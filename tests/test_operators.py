import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, to_json

from askframe.operators import charts, constraints, documents, mutations, ranking
from askframe.operators.closure import transitive_closure
from askframe.operators.constraints import ForeignKey
from askframe.operators.frames import sanitize_column_names
from askframe.operators.search import WordIndex
from askframe.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows, settings


def reference_reachability(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    reachable = []
    for start in {source for source, _ in edges}:
        visited, frontier, depth = set(), {start}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            reachable += [(start, node, depth) for node in frontier]
    return sorted(reachable)


@pytest.mark.parametrize(
    "edges",
    [
        [(node, node + 1) for node in range(130)],
        [(node, (node + 1) % 16) for node in range(16)] + [(3, 3)],
        [
            (random.Random(n).randrange(40), random.Random(-n - 99).randrange(40))
            for n in range(70)
        ],
    ],
    ids=["long chain", "loops", "random"],
)
def test_transitive_closure_matches_breadth_first_search(spark, edges):
    closure_df = transitive_closure(
        make_df(spark, [*edges, edges[0], (1, None)], "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(closure_df) == reference_reachability(edges)


def test_transitive_closure_scales_to_high_degree_node(spark):
    edges_df = (
        spark.range(1, 200_000)
        .selectExpr("0L AS a", "id AS b")
        .union(make_df(spark, [(-1, 0)], "a bigint, b bigint"))
    )
    assert collect_sorted_rows(
        transitive_closure(edges_df, "a", "b").groupBy("depth").count()
    ) == [(1, 200_000), (2, 199_999)]


def test_paginate_returns_global_positions_and_total_count(spark):
    assert collect_sorted_rows(
        ranking.paginate(spark.range(5), [desc("id")], page=2, page_size=3)
    ) == [(4, 1, 5), (5, 0, 5)]
    with pytest.raises(ValueError):
        ranking.paginate(spark.range(5), ["id"], page=0, page_size=3)


@pytest.mark.parametrize("page", [1, 2, 3, 6, 7, 8])
def test_shallow_and_deep_pages_use_consistent_ordering(spark, page):
    rows = [(n, None if n % 7 == 0 else n * n % 5) for n in range(31_000)]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    expected = [
        (position, *row, len(rows)) for position, row in enumerate(sorted_rows, 1)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        page_df = ranking.paginate(
            make_df(spark, rows, "id int, score int"), [desc("score"), "id"], page, 5000
        )
        assert dict(page_df.dtypes)["position"] == "bigint"
        assert collect_sorted_rows(page_df) == expected[(page - 1) * 5000 : page * 5000]


def test_sample_is_stable_when_unsampled_row_is_removed(spark):
    sample = collect_sorted_rows(
        ranking.deterministic_sample(spark.range(200), "id", 10)
    )
    unsampled_id = next(n for n in range(200) if (n,) not in sample)
    remaining_df = spark.range(200).filter(col("id") != unsampled_id).repartition(5)
    assert (
        collect_sorted_rows(ranking.deterministic_sample(remaining_df, "id", 10))
        == sample
    )


def test_parse_documents_requires_exactly_one_json_value(spark):
    # The malformed JSON is synthetic test data.
    malformed = [
        "{} x",
        "{}{}",
        "{}, 1",
        "{}]",
        "{}, 5]",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        " ",
        None,
    ]
    valid = ['{"a": 1, "a": 2}', " null\n", "7"]
    parsed_df = documents.parse_documents(
        make_df(spark, [(body,) for body in malformed + valid], "body string"), "body"
    )
    actual = dict(
        collect_sorted_rows(
            parsed_df.select("body", to_json(documents.DOCUMENT.value()))
        )
    )
    assert actual == dict.fromkeys(malformed) | dict(
        zip(valid, ['{"a":2}', "null", "7"])
    )


def test_wide_json_expands_to_one_column_per_key(spark, warehouse):
    sparse_fields = {f"k{n:04}": n for n in range(998)}
    rows = [
        (1, '{"a": 1, "A": "x", "id": true}'),
        (2, '{"a": [1], "A": null}'),
        (3, json.dumps(sparse_fields)),
    ]
    wide_df = warehouse.replace(
        "wide",
        documents.expand_json_keys(
            make_df(spark, rows, "id int, body string"), "id", "body"
        ),
    )
    assert wide_df.columns == ["id", "A", "a_2", "id_2", *sparse_fields]
    cells = collect_sorted_rows(
        documents.unpivot_cells(wide_df, "id"), "id", "column_name", "json_type"
    )
    assert cells[:4] == [
        (1, "A", "string"),
        (1, "a", "number"),
        (1, "id", "boolean"),
        (2, "a", "array"),
    ]
    assert cells[4:] == [(3, key, "number") for key in sparse_fields]


def test_sanitized_column_names_are_unique():
    assert sanitize_column_names(["count(1)", "a", "A", "a_2", ""]) == [
        "count_1_",
        "a",
        "A_2",
        "a_2_2",
        "_",
    ]


def test_null_rule_result_is_not_a_violation(spark):
    df = make_df(spark, [(1, 9), (2, None), (3, 3)], "id int, rating int")
    rules = {"range": col("rating") <= 5, **constraints.required(["rating"])}
    assert collect_sorted_rows(
        df.select("id", constraints.get_violated_rules(rules))
    ) == [(1, ["range"]), (2, ["rating"]), (3, [])]
    assert collect_sorted_rows(constraints.count_rule_violations(df, rules)) == [
        ("range", 3, 1),
        ("rating", 3, 1),
    ]


def test_partially_null_composite_foreign_key_is_not_an_orphan(spark):
    child_df = make_df(spark, [(1, 1), (1, 2), (1, 2), (9, None)], "a int, b int")
    foreign_key = ForeignKey(("a", "b"), "parent", ("x", "y"))
    assert collect_sorted_rows(
        constraints.find_orphan_keys(
            child_df, make_df(spark, [(1, 1)] * 2, "x int, y int"), foreign_key
        )
    ) == [(1, 2, 2)]


def test_deletes_cascade_through_grandchildren(spark, warehouse):
    tables = {
        "notes": make_df(
            spark, [(100, 10), (101, 20), (102, None)], "id int, order_id int"
        ),
        "orders": make_df(spark, [(10, 1), (20, 2)], "id int, buyer int"),
        "buyers": make_df(spark, [(1, True), (2, None)], "id int, closed boolean"),
    }
    foreign_keys = {
        "orders": [ForeignKey(("buyer",), "buyers", ("id",))],
        "notes": [ForeignKey(("order_id",), "orders", ("id",), "set null")],
    }
    results = mutations.cascade_deletes(tables, {"buyers": col("closed")}, foreign_keys)
    assert collect_sorted_rows(results["orders"].remaining) == [(20, 2)]
    assert collect_sorted_rows(results["notes"].remaining) == [
        (100, None),
        (101, 20),
        (102, None),
    ]
    with warehouse.publish() as draft:
        assert results["notes"].write(draft, "notes") == (3, 0, 1, 3)


def test_histogram_bin_edges_are_exact(spark):
    def collect_bins(*amounts: str) -> list[tuple]:
        df = make_df(
            spark, [(Decimal(amount),) for amount in amounts], "v decimal(18,2)"
        )
        return collect_sorted_rows(charts.build_histogram(df, col("v"), 3))

    assert collect_bins("0.00", "0.09", "0.10", "0.30") == [
        (1, 0.0, 0.1, 2),
        (2, 0.1, 0.2, 1),
        (3, 0.2, 0.3, 1),
    ]
    assert collect_bins("7.00", "7.00") == [(1, 7.0, 7.0, 2)]


def test_pie_chart_groups_into_other_only_above_slice_limit(spark):
    df = make_df(
        spark, [(kind,) for kind in ["a", "a", "a", "b", "c", None]], "kind string"
    )
    assert collect_sorted_rows(
        charts.build_pie_slices(df, "kind", 3), "label", "row_count"
    ) == [("a", 3), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(charts.build_pie_slices(df, "kind", 2)) == [
        (1, "a", 3, 60.0),
        (2, "Other", 2, 40.0),
    ]


def test_time_series_fills_missing_quarters(spark):
    sales_df = make_df(
        spark, [(date(2024, 11, 30), 2), (date(2025, 5, 31), 3)], "day date, amount int"
    )
    series_df = charts.build_time_series(
        sales_df, col("day"), col("amount"), ["quarter"]
    )
    assert collect_sorted_rows(series_df, "period_start", "total") == [
        (date(2024, 10, 1), 2),
        (date(2025, 1, 1), 0),
        (date(2025, 4, 1), 3),
    ]


def test_persisted_index_is_searchable_after_reopening(spark, warehouse):
    texts_df = make_df(
        spark,
        [(1, "Red fish", "red " + "x " * 50_000 + "boat"), (2, "red", None)],
        "id int, a string, b string",
    )
    WordIndex(warehouse, "words").build(texts_df, "id", ["a", "b"])
    reopened_index = WordIndex(Warehouse(spark, warehouse.root), "words")
    assert collect_sorted_rows(
        reopened_index.search(["boat, RED red", "red", "?"])
    ) == [
        ("boat, RED red", 1, 3),
        ("red", 1, 2),
        ("red", 2, 1),
    ]
