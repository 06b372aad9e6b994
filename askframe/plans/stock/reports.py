"""Stock reports computed directly from the exported files. Records that a load would reject are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnull, try_element_at, when

from askframe.operators.windows import number_rows
from askframe.plans.stock.model import inventory_files
from askframe.sources.scratch import snapshot
from askframe.sources.tables import read_table
from askframe.sources.warehouse import REJECT_REASON_COLUMN


def _stock_in_active_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    files = inventory_files(read_table(spark, data_dir, "json_bundles"))
    valid_records = files.select("file_id", "warehouses", inline("records")).filter(
        isnull(REJECT_REASON_COLUMN)
    )
    warehouse = when(
        col("warehouse_no") > 0, try_element_at("warehouses", "warehouse_no")
    )
    return valid_records.filter(warehouse["is_active"]).withColumn(
        "warehouse_name", warehouse["name"]
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock strictly below its reorder level in active warehouses, numbered by descending shortfall."""
    detail_cols = ["product_id", "warehouse_name", "quantity", "reorder_level"]
    shortfall = (col("reorder_level").cast("bigint") - col("quantity")).alias(
        "shortfall"
    )
    stock = _stock_in_active_warehouses(spark, data_dir).select(
        "file_id", "entry_no", *detail_cols, shortfall
    )
    numbered = number_rows(
        snapshot(stock.filter("shortfall > 0")),
        [-col("shortfall"), "file_id", "entry_no"],
    )
    return numbered.select("file_id", "entry_no", "position", *detail_cols, "shortfall")


def stock_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record count and total units per active warehouse. Warehouses that share a name are kept separate."""
    by_warehouse = _stock_in_active_warehouses(spark, data_dir).groupBy(
        "file_id", "warehouse_no", "warehouse_name"
    )
    return by_warehouse.agg(
        count("*").alias("record_count"), F.sum("quantity").alias("total_units")
    )
