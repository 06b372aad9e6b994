"""Bucket orders and line items by order key so they can be joined without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from askframe.functions.numbers import cents, zero_if_null, total
from askframe.session import shuffle_width
from askframe.sources.buckets import write_bucketed_tables
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

ORDER_KEYS = {"orders": ["o_orderkey"], "lineitem": ["l_orderkey"]}


def distribute_order_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pieces: int = 0,
    prefix: str = "distributed_",
) -> DataFrame:
    """Write orders and line items bucketed by order key, and compute per-order totals from them without a shuffle.

    Both tables are registered in the catalog with ``prefix`` prepended to their names. ``pieces`` is the number of
    buckets; 0 uses one bucket per shuffle partition.
    """
    tables = {prefix + name: read_table(spark, data_dir, name) for name in ORDER_KEYS}
    bucket_keys = dict(zip(tables, ORDER_KEYS.values()))
    orders, line_items = write_bucketed_tables(
        Warehouse(spark, target), tables, bucket_keys, pieces or shuffle_width(spark)
    ).values()
    totals = line_items.groupBy("l_orderkey").agg(
        count("*").alias("line_count"),
        total(cents("l_extendedprice")).alias("line_total"),
    )
    return orders.join(
        totals.hint("merge"), col("o_orderkey") == col("l_orderkey"), "left"
    ).select(
        col("o_orderkey").alias("order_id"),
        col("o_orderstatus").alias("status"),
        zero_if_null("line_count").alias("line_count"),
        "line_total",
    )
