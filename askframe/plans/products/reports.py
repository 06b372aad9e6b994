"""Queries over product documents. Fields with a mismatched JSON type are parsed as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from askframe.operators import documents
from askframe.plans.products.model import current_items
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

PROFILED_PATHS = (
    "id",
    "price",
    "tags",
    "brand",
    "discount",
    "dimensions",
    "dimensions.weight_g",
)


def _read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed")


def saved_searches() -> dict[str, Column]:
    return {
        "electronics": col("category") == "electronics",
        "on_sale": array_contains("tags", "sale"),
        "under_50": col("price") < 50,
        "low_stock": col("inventory_count") < 10,
    }


def product_search(
    spark: SparkSession, data_dir: str, searches: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return active products matching each named predicate in a single pass. Defaults to ``saved_searches``."""
    matched_searches = array(
        *(
            when(predicate, name)
            for name, predicate in (searches or saved_searches()).items()
        )
    )
    active_items = current_items(_read_product_feed(spark, data_dir)).filter(
        "is_active"
    )
    matches = active_items.select(
        explode(matched_searches).alias("search"),
        "category",
        "id",
        "name",
        "price",
        "inventory_count",
    )
    return matches.filter(isnotnull("search"))


def product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per variant of each current product."""
    items = current_items(_read_product_feed(spark, data_dir)).select(
        "*", posexplode("variants").alias("index", "variant")
    )
    return items.select(
        "category",
        "id",
        (col("index") + 1).alias("variant_no"),
        "name",
        "price",
        "variant.*",
    )


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's total and active item counts, highest-priced active item and active item tags."""
    is_active = col("is_active")
    tags = posexplode_outer(when(is_active, array_distinct("tags"))).alias(
        "tag_no", "tag"
    )
    item_tags = current_items(_read_product_feed(spark, data_dir)).select(
        "category", "id", "price", is_active, tags
    )
    # Exploding produces one row per tag, so count only the first row of each item.
    is_first_row = coalesce("tag_no", lit(0)) == 0
    price_sort_key = struct((-col("price")).alias("order"), "id", "price")
    top_priced_item = F.min(
        when(is_first_row & is_active & isnotnull("price"), price_sort_key)
    )
    return item_tags.groupBy("category").agg(
        count_if(is_first_row).alias("item_count"),
        count_if(is_first_row & is_active).alias("active_count"),
        top_priced_item["price"].alias("top_price"),
        top_priced_item["id"].alias("top_id"),
        sort_array(collect_set("tag")).alias("tags"),
    )


def documents_to_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the feed to ``feed_documents`` with one column per JSON key, and return the table unpivoted."""
    wide_df = documents.expand_json_keys(
        _read_product_feed(spark, data_dir), "feed_seq", "body"
    )
    return documents.unpivot_cells(
        Warehouse(spark, target).replace("feed_documents", wide_df), "feed_seq"
    )


def document_field_presence(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = PROFILED_PATHS
) -> DataFrame:
    """Count missing, null and non-null values per field across all writes. Document stores distinguish all three."""
    return documents.count_field_presence(
        _read_product_feed(spark, data_dir), "body", paths
    )
