"""Rental reports on inventory, customer balances and sales. A rental is open until it is returned."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from askframe.functions.dates import MICROS_PER_DAY, in_range, month_start, utc_midnight
from askframe.functions.numbers import (
    money,
    zero_if_null,
    total,
    sum_or_zero,
    truncating_divide,
)
from askframe.operators.frames import explode_numbered
from askframe.operators.ranking import first_per_group, top_k
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

REPORT_DAY = date(2025, 12, 15)


def explode_payments(rentals: DataFrame) -> DataFrame:
    """Return one row per payment, with its rental's columns and its array position as ``payment_no``."""
    exploded_df = explode_numbered(rentals, "payments", "payment_no", "payment")
    return exploded_df.select("*", "payment.*").drop("payments", "payment")


def _read_open_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rentals").filter(isnull("return_date"))


def _join_films(spark: SparkSession, data_dir: str, rentals: DataFrame) -> DataFrame:
    """Inner join rentals to their copies and films, and add ``due_date``."""
    copies = read_table(spark, data_dir, "film_copies").join(
        read_table(spark, data_dir, "films"), "film_id"
    )
    duration_micros = try_multiply(
        col("rental_duration").cast("bigint"), lit(MICROS_PER_DAY)
    )
    due_date = timestamp_micros(try_add(unix_micros("rental_date"), duration_micros))
    return rentals.join(copies, "inventory_id").withColumn("due_date", due_date)


def _revenue_per_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``payment_count`` and revenue (``takings``) per copy with payments, then inner join to the copies."""
    payments = explode_payments(read_table(spark, data_dir, "rentals")).filter(
        isnotnull("amount")
    )
    revenue = payments.groupBy("inventory_id").agg(
        count("*").alias("payment_count"), F.sum("amount").alias("takings")
    )
    return revenue.join(read_table(spark, data_dir, "film_copies"), "inventory_id")


def copy_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's stock status and, if it is rented out, the customer on its latest open rental."""
    latest_customer_id = max_by("customer_id", struct("rental_date", "rental_id"))
    by_copy = _read_open_rentals(spark, data_dir).groupBy("inventory_id")
    rented_copies = by_copy.agg(
        count("*").alias("open_rentals"), latest_customer_id.alias("holder_id")
    )
    return (
        read_table(spark, data_dir, "film_copies")
        .join(rented_copies, "inventory_id", "left")
        .select(
            "inventory_id",
            isnull("open_rentals").alias("in_stock"),
            zero_if_null("open_rentals").alias("open_rentals"),
            "holder_id",
        )
    )


def film_stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of in-stock and rented-out copies per film and store."""
    rented_copies = (
        _read_open_rentals(spark, data_dir)
        .select("inventory_id", lit(True).alias("is_out"))
        .distinct()
    )
    copies = read_table(spark, data_dir, "film_copies").join(
        rented_copies, "inventory_id", "left"
    )
    conditions = {"in_stock_ids": isnull("is_out"), "out_ids": isnotnull("is_out")}
    return copies.groupBy("film_id", "store_id").agg(
        *(
            sort_array(collect_list(when(cond, col("inventory_id")))).alias(name)
            for name, cond in conditions.items()
        )
    )


def customer_balance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    daily_late_fee: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Compute each customer's balance at the start of ``as_of`` (UTC): rental fees plus late fees minus payments.

    Late fees are charged per full day a return was late. Open rentals incur no late fee until they are returned.
    """
    cutoff = lit(utc_midnight(as_of))
    rentals = read_table(spark, data_dir, "rentals")
    days_late = truncating_divide(
        unix_micros("return_date") - unix_micros("due_date"), lit(MICROS_PER_DAY)
    )
    charges = _join_films(
        spark, data_dir, rentals.filter(col("rental_date") <= cutoff)
    ).select(
        "customer_id", "rental_rate", greatest(days_late, lit(0)).alias("days_late")
    )
    # The outer explode keeps a row for every rental, so customers with no charges or payments are still included.
    payments = rentals.select("customer_id", inline_outer("payments")).select(
        "customer_id",
        when(col("payment_date") <= cutoff, col("amount")).alias("amount"),
    )
    ledger = charges.unionByName(payments, allowMissingColumns=True)
    totals = ledger.groupBy("customer_id").agg(
        sum_or_zero("rental_rate").alias("rental_fees"),
        money(zero_if_null(F.sum("days_late")) * lit(daily_late_fee)).alias(
            "late_fees"
        ),
        sum_or_zero("amount").alias("paid"),
    )
    return totals.withColumn(
        "balance", money(col("rental_fees") + col("late_fees") - col("paid"))
    )


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    min_payments: int = 1,
    min_amount: Decimal = Decimal("5.00"),
) -> DataFrame:
    """Return customers whose payments exceed both thresholds in the calendar month three months before ``as_of``.

    Name and email come from the latest rental. Thresholds must be positive, since zero would reward everyone.
    """
    if min_payments <= 0 or min_amount <= 0:
        raise ValueError("min_payments and min_amount must be greater than zero")
    rentals = read_table(spark, data_dir, "rentals")
    month_bounds = [
        utc_midnight(month_start(as_of, month_offset)) for month_offset in (-3, -2)
    ]
    eligible_customers = (
        explode_payments(rentals)
        .filter(in_range(col("payment_date"), *month_bounds))
        .groupBy("customer_id")
        .agg(count("*").alias("payment_count"), total("amount").alias("total_paid"))
        .filter(
            (col("payment_count") > min_payments) & (col("total_paid") > min_amount)
        )
    )
    contact_columns = ["customer_id", "customer_name", "customer_email"]
    contact_variants = rentals.groupBy(*contact_columns).agg(
        F.max("rental_id").alias("last_used")
    )
    contacts = first_per_group(
        contact_variants, ["customer_id"], [desc("last_used")]
    ).select(*contact_columns)
    return contacts.join(eligible_customers, "customer_id")


def overdue_rentals(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, k: int = 20
) -> DataFrame:
    """Return the ``k`` oldest open rentals that were due before the start of ``as_of`` (UTC)."""
    open_rentals = _join_films(spark, data_dir, _read_open_rentals(spark, data_dir))
    overdue = open_rentals.filter(col("due_date") < lit(utc_midnight(as_of)))
    report_df = overdue.select(
        "rental_id",
        "customer_name",
        "customer_email",
        "title",
        "rental_date",
        "due_date",
    )
    return top_k(report_df, ["rental_date", "rental_id"], k)


def most_rented_films(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` films by rental count across all copies."""
    per_copy = read_table(spark, data_dir, "rentals").groupBy("inventory_id").count()
    by_film = per_copy.join(
        read_table(spark, data_dir, "film_copies"), "inventory_id"
    ).groupBy("film_id")
    titles = read_table(spark, data_dir, "films").select("film_id", "title")
    films = titles.join(by_film.agg(F.sum("count").alias("rental_count")), "film_id")
    return top_k(films, [desc("rental_count"), "film_id"], k)


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's revenue, location and manager. Payments are attributed to the store that owns the copy."""
    sales = (
        _revenue_per_copy(spark, data_dir)
        .groupBy("store_id")
        .agg(total("takings").alias("total_sales"))
    )
    store_variants = (
        read_table(spark, data_dir, "film_copies")
        .groupBy("store_id", "store_city", "store_country", "store_manager")
        .agg(F.min("inventory_id").alias("first_used"))
    )
    stores = first_per_group(store_variants, ["store_id"], ["first_used"]).select(
        "store_id",
        concat("store_city", lit(","), "store_country").alias("store"),
        col("store_manager").alias("manager"),
    )
    return stores.join(sales, "store_id")


def refresh_category_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    view: str = "category_sales",
) -> DataFrame:
    """Refresh the materialized view of revenue per category. A film counts in full toward each of its categories."""
    agg_exprs = [
        F.sum("payment_count").alias("payment_count"),
        total("takings").alias("takings"),
    ]
    per_film = _revenue_per_copy(spark, data_dir).groupBy("film_id").agg(*agg_exprs)
    films = per_film.join(read_table(spark, data_dir, "films"), "film_id")
    exploded_df = films.withColumn(
        "category", explode(array_distinct("categories"))
    ).filter(isnotnull("category"))
    sales = (
        exploded_df.groupBy("category")
        .agg(*agg_exprs)
        .withColumnRenamed("takings", "total_sales")
    )
    return Warehouse(spark, target).materialize(view, sales)
