"""Maintain the products table, which holds the latest document for each item and is partitioned by category."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_size, count, count_if, isnotnull, isnull

from askframe.plans.products.model import ITEM_KEY, product_writes
from askframe.sources.layout import folder_name, upsert
from askframe.sources.scratch import brief_snapshot
from askframe.sources.tables import read_table
from askframe.sources.warehouse import (
    REJECT_REASON_COLUMN,
    Draft,
    Warehouse,
    rejects_table_name,
)

PRODUCTS = "products"

log = logging.getLogger(__name__)


def merge_product_feed(draft: Draft, feed: DataFrame) -> None:
    """Upsert feed records (``feed_seq``, ``body``) into the products table, creating it if it doesn't exist.

    The highest ``feed_seq`` wins regardless of arrival order, so loads can overlap, be replayed or arrive out of order.
    The written and failed counts are logged and stored in the version's notes under ``last_product_load``.
    """
    write_metrics = Observation()
    count_exprs = count_if(isnull(REJECT_REASON_COLUMN)).alias("written"), count(
        REJECT_REASON_COLUMN
    ).alias("failed")
    with brief_snapshot(
        product_writes(feed).observe(write_metrics, *count_exprs)
    ) as updates:
        valid_records = (
            updates.filter(isnull(REJECT_REASON_COLUMN))
            .drop(REJECT_REASON_COLUMN)
            .withColumn("category_folder", folder_name("category"))
        )
        upsert(
            draft,
            PRODUCTS,
            valid_records,
            ITEM_KEY,
            "feed_seq",
            partition_by=["category_folder"],
        )
        rejected_records = updates.filter(isnotnull(REJECT_REASON_COLUMN)).select(
            "feed_seq", "body", REJECT_REASON_COLUMN
        )
        upsert(
            draft,
            rejects_table_name(PRODUCTS),
            rejected_records,
            ["feed_seq"],
            "feed_seq",
        )
    draft.notes["last_product_load"] = write_metrics.get
    log.info(
        "Wrote %(written)d product documents; %(failed)d failed", write_metrics.get
    )


def upsert_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the product feed into the products table under ``target``, and return a summary of every stored item."""
    with Warehouse(spark, target).publish() as draft:
        merge_product_feed(draft, read_table(spark, data_dir, "product_feed"))
    return draft.read(PRODUCTS).select(
        "category",
        "id",
        "feed_seq",
        "name",
        "price",
        "inventory_count",
        "is_active",
        "created_at",
        array_size("tags").alias("tag_count"),
        array_size("variants").alias("variant_count"),
    )
