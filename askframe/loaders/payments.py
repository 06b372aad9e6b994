"""Load rental payments into a table partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from askframe.functions.dates import (
    in_range,
    month_start,
    utc_date,
    utc_midnight,
    year_month,
)
from askframe.operators.constraints import null_columns_message
from askframe.plans.rental.reports import explode_payments
from askframe.sources.layout import repartition_for_write
from askframe.sources.tables import read_table
from askframe.sources.warehouse import REJECT_REASON_COLUMN, Warehouse


def partition_payments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_month: date = date(2025, 1, 1),
    months: int = 12,
) -> DataFrame:
    """Load rental payments partitioned by ``pay_month`` (UTC) to enable partition pruning.

    Payments that lack required values or fall outside the configured months are rejected, so no unexpected partitions
    are created.
    """
    is_in_range = in_range(
        col("payment_date"),
        *(utc_midnight(month_start(first_month, n)) for n in (0, months)),
    )
    null_error = null_columns_message(["payment_id", "amount", "payment_date"])
    reject_reason = coalesce(null_error, when(~is_in_range, "month not declared"))
    payments = explode_payments(read_table(spark, data_dir, "rentals")).select(
        "rental_id",
        "payment_no",
        "payment_id",
        "customer_id",
        "staff_id",
        "amount",
        "payment_date",
        when(is_in_range, year_month(utc_date("payment_date"))).alias("pay_month"),
        reject_reason.alias(REJECT_REASON_COLUMN),
    )
    with Warehouse(spark, target).publish() as draft:
        return draft.replace_checked(
            "payments", repartition_for_write(payments, ["pay_month"]), ["pay_month"]
        )
