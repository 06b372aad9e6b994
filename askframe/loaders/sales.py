"""Load sales customers and orders from JSON files of the form ``{"customers": [...], "orders": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from askframe.loaders.report import counts_by, write_load_report
from askframe.operators.constraints import null_columns_message
from askframe.session import map_concurrently
from askframe.sources.text_files import RAW_TEXT, read_json_bundles
from askframe.sources.warehouse import REJECT_REASON_COLUMN, Warehouse

SALES_SCHEMAS = {
    "customers": "customer_id bigint, name string, region string",
    "orders": "order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2), status string",
}


def load_sales_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild both tables from the files in ``source``. All fields are required, but foreign keys are not enforced.

    Returns the stored orders with each customer's region, which is null if the customer was not loaded.
    """
    with Warehouse(spark, target).publish() as draft:

        def load_table(table: str) -> DataFrame:
            df = read_json_bundles(spark, source, table, SALES_SCHEMAS[table])
            reject_reason = coalesce(
                REJECT_REASON_COLUMN,
                null_columns_message(df.drop(REJECT_REASON_COLUMN, RAW_TEXT).columns),
            )
            draft.drop(table)
            return draft.append_checked(
                table,
                df.withColumn(REJECT_REASON_COLUMN, reject_reason),
                evidence=[RAW_TEXT],
            )

        customers, orders = map_concurrently(spark, load_table, SALES_SCHEMAS)
        region_counts = counts_by(customers, "region", "customers in region")
        status_counts = counts_by(orders, "status", "orders with status")
        write_load_report(draft, "sales", SALES_SCHEMAS, region_counts, status_counts)
    return orders.join(customers, "customer_id", "left").select(
        *orders.columns, "region"
    )
