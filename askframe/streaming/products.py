"""Streaming upserts from the product document feed into the products table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.loaders.products import PRODUCTS, merge_product_feed
from askframe.session import count_task_slots
from askframe.sources.warehouse import Warehouse
from askframe.streaming.batches import TriggerOptions, apply_batches, read_table_stream


def stream_product_upserts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert incoming documents into the same table as ``upsert_products`` and return each product's latest body."""
    warehouse = Warehouse(spark, target)
    # A batch may be a single file, and repartitioning its rows is much cheaper than parsing them on one core.
    feed = read_table_stream(spark, data_dir, "product_feed", options).repartition(
        count_task_slots(spark), "feed_seq"
    )
    apply_batches(feed, warehouse, PRODUCTS, merge_product_feed, options)
    return warehouse.read(PRODUCTS).select("category", "id", "feed_seq", "body")
