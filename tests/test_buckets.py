import uuid
from decimal import Decimal

import pytest
from pyspark.sql.functions import assert_true, col

from askframe.loaders.orders import distribute_order_tables
from askframe.session import SPARK_ERRORS
from askframe.sources.buckets import register_bucketed_tables, write_bucketed_tables
from askframe.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    plan_of,
    collect_sorted_rows,
    sample_dir,
    settings,
    write_table,
)


def test_bucketed_order_tables_preserve_rows_and_join_without_shuffle(spark, warehouse):
    data_dir = sample_dir("sf0.001")
    first_df = distribute_order_tables(spark, data_dir, warehouse.root, pieces=3)
    second_df = distribute_order_tables(spark, data_dir, warehouse.root, pieces=5)
    assert_same_rows(first_df, second_df)
    for name in ("orders", "lineitem"):
        assert_same_rows(
            spark.table(f"distributed_{name}"), read_table(spark, data_dir, name)
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.sql(
            "SELECT o_orderkey, max(l_quantity) FROM distributed_orders "
            "JOIN distributed_lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey"
        )
        for plan in map(plan_of, (second_df, joined_df)):
            assert (
                "Exchange" not in plan
                and plan.count("SelectedBucketsCount: 5 out of 5") == 2
            )


def test_line_item_prices_are_rounded_before_summing(spark, tmp_path):
    write_table(tmp_path, "orders", [{"o_orderkey": key} for key in (1, 2, 3)])
    prices = [(1, 1.005), (1, 1.005), (1, 1e16), (2, None), (2, float("nan")), (9, 5.0)]
    write_table(
        tmp_path,
        "lineitem",
        [{"l_orderkey": key, "l_extendedprice": price} for key, price in prices],
    )
    totals_df = distribute_order_tables(spark, str(tmp_path)).drop("status")
    assert collect_sorted_rows(totals_df) == [
        (1, 3, Decimal("2.02")),
        (2, 2, None),
        (3, 0, None),
    ]


def test_bucketed_tables_survive_failed_write_and_can_be_reregistered(spark, warehouse):
    bucket_keys = {"numbers": ["id"]}
    write_bucketed_tables(warehouse, {"numbers": spark.range(3)}, bucket_keys, 2)
    with pytest.raises(SPARK_ERRORS):
        write_bucketed_tables(
            warehouse,
            {"numbers": spark.range(9).filter(assert_true(col("id") < 5).isNull())},
            bucket_keys,
            2,
        )
    assert spark.table("numbers").count() == 3
    spark.sql("DROP TABLE numbers")
    register_bucketed_tables(warehouse)
    assert collect_sorted_rows(spark.table("numbers")) == [(0,), (1,), (2,)]
    assert "Exchange" not in plan_of(spark.table("numbers").groupBy("id").count())


def test_rejects_table_name_conflicts_and_mismatched_key_types(spark, warehouse):
    name = f"mine_{uuid.uuid4().hex}"
    spark.range(4).write.saveAsTable(name)
    with pytest.raises(ValueError, match="another table"):
        write_bucketed_tables(warehouse, {name: spark.range(1)}, {name: ["id"]}, 2)
    assert spark.table(name).count() == 4
    mismatched_tables = {
        "a": spark.range(1),
        "b": spark.range(1).selectExpr("int(id) AS id"),
    }
    with pytest.raises(ValueError, match="same types"):
        write_bucketed_tables(
            warehouse, mismatched_tables, dict.fromkeys(mismatched_tables, ["id"]), 2
        )
