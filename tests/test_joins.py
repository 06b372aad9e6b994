"""Tests for lateral, outer and collated joins against reference implementations."""

import random
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from askframe.operators import outer_joins, windows
from askframe.operators.collation import (
    collated_groups,
    collated_join,
    with_representative,
)
from askframe.operators.lateral import join_latest_before, add_range_totals
from askframe.operators.outer_joins import outer_join
from askframe.plans.banking.reports import (
    reconcile_accounts,
    transactions_before_alerts,
)
from askframe.plans.quality.structure import name_groups
from askframe.sources import tables
from tests.support import make_df, plan_of, collect_sorted_rows, settings, write_table

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_partition_fraction(df):
    sizes = [
        size
        for (size,) in df.groupBy(spark_partition_id())
        .count()
        .select("count")
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("n, inclusive, how", [(3, False, "left"), (1, True, "inner")])
def test_lateral_join_matches_per_row_lookup(spark, monkeypatch, n, inclusive, how):
    monkeypatch.setattr(windows, "MIN_BLOCK_ROWS", 5)
    monkeypatch.setattr(
        tables, "MAX_LOOKUP_BYTES", 0 if inclusive else tables.MAX_LOOKUP_BYTES
    )
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["a", "b", None]
    times = [None, *range(12)]
    outer = [
        (rng.choice([*keys, "unknown"]), rng.choice(times), rng.randrange(2))
        for _ in range(150)
    ]
    inner = [(rng.choice([*keys, "unasked"]), rng.choice(times), i) for i in range(100)]

    expected = []
    for row in outer:
        candidates = [
            (time, tie)
            for key, time, tie in inner
            if None not in (key, time, row[1]) and key == row[0]
        ]
        latest = sorted(
            (pair for pair in candidates if pair[0] < row[1] + inclusive), reverse=True
        )[:n]
        matches = [(rank, *pair) for rank, pair in enumerate(latest, 1)] or [
            (None,) * 3
        ] * (how == "left")
        expected += [row + match for match in matches]
    input_dfs = make_df(spark, outer, "key string, end int, offer int"), make_df(
        spark, inner, "key string, time int, tie int"
    )
    result_df = join_latest_before(
        *input_dfs, "key", "end", ["time", "tie"], n, inclusive, how
    )
    assert result_df.columns == ["key", "end", "offer", "recency", "time", "tie"]
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        expected, key=repr
    )


def test_range_totals_match_per_row_sums(spark, monkeypatch):
    monkeypatch.setattr(windows, "MIN_BLOCK_ROWS", 5)
    rng = random.Random(2)
    keys = ["hot"] * 5 + ["a", None]
    times = [None, *range(12)]
    outer, inner = (
        [(rng.choice(keys), *rng.choices(times, k=2)) for _ in range(150)]
        for _ in range(2)
    )

    def expected_totals(key, start, end):
        values = [
            row[2] or 0
            for row in inner
            if None not in (*row[:2], start, end)
            and row[0] == key
            and start <= row[1] < end
        ]
        return key, start, end, len(values), sum(values)

    input_dfs = make_df(spark, outer, "key string, end int, start int"), make_df(
        spark, inner, "key string, sign int, time int"
    )
    result_df = add_range_totals(
        *input_dfs,
        "key",
        col("end"),
        col("start"),
        "sign",
        {"number": lit(1), "sum": col("time")},
    )
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        (expected_totals(*row) for row in outer), key=repr
    )


def test_single_key_lateral_join_avoids_skew_and_cartesian_product(spark):
    outer_df = spark.range(100_000).selectExpr("1 AS account", "2 * id + 1 AS bound")
    inner_df = spark.range(100_000).selectExpr("1 AS account", "2 * id AS time")
    with settings(spark, NO_AQE_OR_BROADCAST):
        result_df = join_latest_before(outer_df, inner_df, "account", "bound", ["time"])
        assert (
            result_df.filter("time = bound - 1").count() == 100_000
            and largest_partition_fraction(result_df) < 0.5
        )


def test_alerts_join_to_strictly_earlier_transactions(spark, tmp_path):
    def make_timestamp(day):
        return datetime(2025, 1, day, tzinfo=timezone.utc)

    days = {"T1": 1, "T2": 2, "T10": 2, "T4": 3, "T5": 4}
    rows = [
        {
            "transaction_id": key,
            "account_id": "A",
            "transaction_timestamp": make_timestamp(day),
        }
        for key, day in days.items()
    ]
    write_table(tmp_path, "bank_transactions", rows * 2)
    alerts = [
        ("F1", "T1", make_timestamp(4), "Open"),
        ("F1", "T1", make_timestamp(4), "Resolved"),
        ("F2", "T1", make_timestamp(1), None),
        ("F3", "?", make_timestamp(9), None),
    ]
    columns = ["alert_id", "transaction_id", "alert_timestamp", "status"]
    write_table(
        tmp_path, "fraud_alerts", [dict(zip(columns, alert)) for alert in alerts]
    )
    result_df = transactions_before_alerts(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df, "alert_id", "account_id", "recency", "earlier_id"
    ) == [
        ("F1", "A", 1, "T4"),
        ("F1", "A", 2, "T2"),
        ("F1", "A", 3, "T10"),
        ("F2", "A", None, None),
        ("F3", None, None, None),
    ]


@pytest.mark.parametrize("how", ["full", "left", "right"])
def test_outer_join_matches_builtin_join_with_skewed_keys(spark, monkeypatch, how):
    monkeypatch.setattr(outer_joins, "MIN_PIECE_ROWS", 1)
    rng = random.Random(1)

    def make_skewed_df(alias, hot_keys):
        rows = [
            (rng.choice([None, *range(40)]), rng.choice(["x", "y", None]), rng.random())
            for _ in range(60)
        ]
        rows += [(key, "x", rng.random()) for key in hot_keys for _ in range(40)] + [
            (hot_keys[0], "y", 0.5)
        ] * 40
        return make_df(spark, rows, "a int, b string, value double").alias(alias)

    left = make_skewed_df("one", [1, 2, 98, None])
    right = make_skewed_df("other", [3, 2, 99, None])
    expected_df = left.join(
        right, expr("one.a = other.a AND one.b = other.b"), how
    ).toDF(*"abcdef")
    result_df = (
        outer_join(left, right, ["a", "b"], how)
        .select("left.*", "right.*")
        .toDF(*"abcdef")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_outer_join_spreads_hot_and_null_keys_across_partitions(spark):
    left = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "map(id, 1) AS details"
    )
    right = spark.range(50).toDF("key")
    with settings(spark, NO_AQE_OR_BROADCAST | {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_fraction(left.join(right, "key", "full")) > 0.33
        assert largest_partition_fraction(outer_join(left, right, ["key"])) < 0.17
        assert largest_partition_fraction(outer_join(right, left, ["key"])) < 0.17


def test_accounts_are_reconciled_row_by_row(spark, tmp_path):
    accounts = [("A", "C1", "USD"), ("B", "C2", None), ("Z", "C3", "USD")]
    write_table(
        tmp_path,
        "bank_accounts",
        [dict(zip(["account_id", "customer_id", "currency"], row)) for row in accounts],
    )
    transactions = [
        ("T1", "A", "USD"),
        ("T1", "A", "USD"),
        ("T2", "A", None),
        ("T3", "B", None),
        ("T4", "a", "USD"),
        ("T5", None, None),
    ]
    columns = ["transaction_id", "account_id", "currency"]
    write_table(
        tmp_path,
        "bank_transactions",
        [dict(zip(columns, row), amount=Decimal(1)) for row in transactions],
    )
    assert collect_sorted_rows(
        reconcile_accounts(spark, str(tmp_path)).drop("account_status")
    ) == [
        (None, "T5", "transaction_only", 1, None, None),
        ("A", "T1", "both", 1, "C1", False),
        ("A", "T2", "both", 1, "C1", True),
        ("B", "T3", "both", 1, "C2", False),
        ("Z", None, "account_only", None, "C3", None),
        ("a", "T4", "transaction_only", 1, None, None),
    ]


def test_collation_ignores_case_accents_and_trailing_spaces_with_stable_representative(
    spark,
):
    names = [
        "muller ",
        "Müller",
        "MULLER",
        "Müller",
        "Müller",
        " muller",
        "Weiß",
        "weiss",
        "O'Neil",
        "ONeil",
        "",
        "  ",
        None,
    ]
    expected = [
        ("", 2),
        (" muller", 1),
        ("MULLER", 4),
        ("O'Neil", 1),
        ("ONeil", 1),
        ("Weiß", 2),
    ]
    for ordering in (names, names[::-1]):
        assert (
            collect_sorted_rows(
                collated_groups(make_df(spark, zip(ordering), "name string"), "name")
            )
            == expected
        )
    canonical = dict(
        collect_sorted_rows(
            with_representative(make_df(spark, zip(names), "name string"), "name"),
            "name",
            "representative",
        )
    )
    assert (
        canonical["muller "],
        canonical["weiss"],
        canonical["  "],
        canonical[None],
    ) == ("MULLER", "Weiß", "", None)


def test_collated_join_uses_equi_join_and_preserves_both_spellings(spark):
    staff_df = make_df(
        spark,
        [("Zoë", "Núñez"), ("Zoe", "Nun ez"), (None, "Núñez")],
        "first string, last string",
    )
    holders_df = make_df(
        spark, [("ZOE ", "NUNEZ"), (None, "Núñez")], "given string, family string"
    )
    with settings(spark, NO_AQE_OR_BROADCAST):
        joined_df = collated_join(
            staff_df, holders_df, [("first", "given"), ("last", "family")]
        )
        assert collect_sorted_rows(joined_df) == [("Zoë", "Núñez", "ZOE ", "NUNEZ")]
        assert not re.search("Cartesian|NestedLoop", plan_of(joined_df))


def test_name_groups_count_each_person_once_per_group(spark, tmp_path):
    write_table(
        tmp_path,
        "employees",
        [{"employee_id": 1, "first_name": "René", "last_name": "rene"}],
    )
    write_table(
        tmp_path,
        "bank_accounts",
        [{"account_id": key, "customer_id": "1", "last_name": "Rene "} for key in "AB"],
    )
    actors = [
        {"actor_id": 1, "first_name": "RENE"},
        {"actor_id": 2, "last_name": "RENE"},
        {"first_name": "AL"},
        None,
    ]
    write_table(tmp_path, "films", [{"film_id": 1, "actors": actors}])
    assert collect_sorted_rows(name_groups(spark, str(tmp_path))) == [
        ("AL", 1, 0, 0, 0),
        ("RENE", 4, 1, 1, 2),
    ]
