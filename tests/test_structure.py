"""Test functional dependency, candidate key and foreign key discovery against brute-force results."""

import functools
import itertools
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from askframe.operators import dependencies
from askframe.operators.dependencies import find_dependencies, extract_lookup_tables
from askframe.operators.relationships import find_relationships
from askframe.plans.quality.structure import discover_dependencies, normalize_table
from askframe.sources.tables import read_table
from tests.support import assert_same_rows, make_df, collect_sorted_rows, sample_dir


def reference_dependencies(table, max_width):
    """Find all minimal functional dependencies by brute force, given a dict of column names to values."""

    @functools.cache
    def count_groups(columns):
        return len(set(zip(*(table[name] for name in columns)))) or 1

    def determines(determinant, *dependents):
        return count_groups(frozenset(determinant)) == count_groups(
            frozenset([*determinant, *dependents])
        )

    rows = []
    for width in range(max_width + 1):
        for determinant in itertools.combinations(sorted(table), width):
            dependents = [
                name
                for name in table
                if name not in determinant and determines(determinant, name)
            ]
            for name in dependents:
                if not any(
                    determines(set(determinant) - {column}, name)
                    for column in determinant
                ):
                    intermediates = [
                        [intermediate]
                        for intermediate in dependents
                        if intermediate != name
                    ]
                    is_transitive = any(
                        determines(intermediate, name)
                        and not determines(intermediate, *determinant)
                        for intermediate in intermediates
                    )
                    rows.append(
                        (
                            ",".join(determinant),
                            name,
                            width,
                            determines(determinant, *table),
                            is_transitive,
                        )
                    )
    return sorted(rows)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_reservation_dependencies_match_reference_implementation(
    spark, awkward_dir, empty_dir, tables
):
    data_dir = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[tables]
    expected = reference_dependencies(
        pq.read_table(f"{data_dir}/reservations.parquet").to_pydict(), 2
    )
    assert collect_sorted_rows(discover_dependencies(spark, data_dir)) == expected


def test_detects_composite_determinants_and_violation_missed_by_sampling(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "SMALLEST_SAMPLE", 8)
    monkeypatch.setattr(dependencies, "_SETS_PER_SCAN", 12)
    rng = random.Random(0)
    points = [
        (rng.randrange(4), rng.randrange(4), rng.randrange(4)) for _ in range(400)
    ]
    rows = [
        (key, a, b, c, (a + b + c) % 4, a // 2 or None, b if key != 77 else 9)
        for key, (a, b, c) in enumerate(points)
    ]
    df = make_df(
        spark, rows, "id int, a int, b int, c int, `a.b` int, half int, nearly_b int"
    )
    actual = collect_sorted_rows(find_dependencies(df, 3).as_table(spark))
    assert actual == reference_dependencies(dict(zip(df.columns, zip(*rows))), 3)
    assert {("a,b,c", "a.b", 3, False, False), ("id", "half", 1, True, True)} <= set(
        actual
    )
    assert ("b", "nearly_b") not in [row[:2] for row in actual]


def test_distinguishes_values_with_partial_hash_collision(spark):
    hashed_df = spark.range(2000).selectExpr(
        "xxhash64(string(id), false) & 65535 AS low_bytes", "string(id) AS text"
    )
    first, second = next(
        (a, b)
        for (low, a), (next_low, b) in itertools.pairwise(
            collect_sorted_rows(hashed_df)
        )
        if low == next_low
    )
    df = make_df(spark, [(1, first), (1, second)], "constant int, text string")
    assert find_dependencies(df, 0).dependents == {(): ["constant"]}


def test_compares_values_exactly_for_each_data_type(spark):
    rows = [
        (0.0, [None, 1], datetime(2025, 1, 1), None, b"\xff"),
        (-0.0, [1, None], datetime(2025, 1, 1, 0, 0, 0, 1), "", b"\xfe"),
    ]
    df = make_df(
        spark,
        rows,
        "zero double, list array<int>, time timestamp_ntz, text string, bytes binary",
    )
    assert find_dependencies(df, 0).dependents == {(): ["zero"]}


def test_extracts_chained_lookup_tables_from_transitive_dependencies(spark):
    flat_df = spark.range(40).selectExpr(
        "id", "id DIV 4 AS town", "-(id DIV 4) AS name", "id DIV 8 AS land", "1 AS one"
    )
    flat_df = flat_df.withColumn("is_north", flat_df.land < 2)
    fact_df, lookups = extract_lookup_tables(flat_df, find_dependencies(flat_df, 1))
    assert fact_df.columns == ["id", "town"]
    assert [df.columns for df in lookups.values()] == [
        ["one"],
        ["land", "is_north"],
        ["town", "name", "land"],
    ]


def test_reservation_normalization_is_lossless(spark, warehouse):
    fact_table, *lookups = normalize_table(
        spark, sample_dir("sf0.01"), warehouse.root
    ).collect()
    assert ["guest_key", "guest_name", "loyalty_tier"] in [
        lookup.columns for lookup in lookups
    ]
    joined_df = warehouse.read(fact_table.table_name)
    flat_df = read_table(spark, sample_dir("sf0.01"), "reservations")
    for name, (key,), *_ in reversed(lookups):
        lookup = warehouse.read(name)
        joined_df = joined_df.join(lookup, joined_df[key].eqNullSafe(lookup[key])).drop(
            lookup[key]
        )
    assert_same_rows(joined_df.select(*flat_df.columns), flat_df)


def test_infers_candidate_and_foreign_keys_from_values_and_types(spark):
    items = [(key, str(key), key // 2) for key in range(10)]
    tables = {
        "items": make_df(spark, items + items[:1], "id long, code string, parent long"),
        "sales": make_df(
            spark,
            [*((key, key + 1, key) for key in range(1, 11)), (None, 2, 0)],
            "nine long, eight long, n int",
        ),
        "nothing": make_df(spark, [], "id long"),
        "flags": make_df(spark, [(True,)], "flag boolean"),
    }
    candidate_keys, foreign_keys = find_relationships(tables)
    assert collect_sorted_rows(candidate_keys) == [
        ("items", "code", 10),
        ("items", "id", 10),
        ("nothing", "id", 0),
    ]
    assert collect_sorted_rows(foreign_keys) == [
        ("items", "parent", "items", "id", 5, 5, 10, "many_to_one"),
        ("sales", "nine", "items", "id", 10, 9, 10, "one_to_one"),
    ]
