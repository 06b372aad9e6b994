"""Sales reports. Orders and line items are pre-aggregated before joins wherever the result allows it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    to_date,
    when,
)

from askframe.functions.dates import (
    date_shift,
    in_range,
    in_year,
    period_bounds,
    strftime,
    units_elapsed,
)
from askframe.functions.numbers import cents, money, zero_if_null, safe_divide, total
from askframe.operators import charts
from askframe.operators.aggregates import set_operation_counts, add_percent_of_total
from askframe.operators.frames import union_labelled
from askframe.operators.ranking import top_k
from askframe.operators.windows import nulls_last, number_rows
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small, read_table

REPORT_DAY = date(2001, 7, 15)
DELIVERED = "F"
PENDING = "P"
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
REGIONS = ("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
        col("o_orderstatus").alias("status"),
        col("o_orderdate").alias("ordered_at"),
        cents("o_totalprice").alias("amount"),
    )


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customer")
    return customers.selectExpr(
        "c_custkey AS customer_id",
        "c_name AS customer_name",
        "c_nationkey AS nation_id",
    )


def _read_nation_regions(
    spark: SparkSession, data_dir: str, regions: str = "left"
) -> DataFrame:
    """Return ``nation_id``, ``nation`` and ``region``. ``regions`` is the join type from nations to regions."""
    nations = read_table(spark, data_dir, "nation")
    all_regions = read_table(spark, data_dir, "region")
    joined = nations.join(
        broadcast_if_small(all_regions),
        col("n_regionkey") == col("r_regionkey"),
        regions,
    )
    return broadcast_if_small(
        joined.selectExpr(
            "n_nationkey AS nation_id", "n_name AS nation", "r_name AS region"
        )
    )


def _delivered_sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = _read_orders(spark, data_dir).filter(col("status") == DELIVERED)
    customer_totals = delivered.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count("amount").alias("priced"),
        F.sum("amount").alias("spent"),
    )
    return customer_totals.join(_read_customers(spark, data_dir), "customer_id")


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order count, revenue and average value per region. The count includes null-priced orders."""
    sales = _delivered_sales_per_customer(spark, data_dir).join(
        _read_nation_regions(spark, data_dir, "inner"), "nation_id"
    )
    return sales.groupBy("region").agg(
        F.sum("order_count").alias("order_count"),
        total("spent").alias("revenue"),
        safe_divide(F.sum("spent"), F.sum("priced")).alias("avg_order_value"),
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by spend on delivered orders. Grouping by ID keeps duplicate names separate."""
    sales = _delivered_sales_per_customer(spark, data_dir).join(
        _read_nation_regions(spark, data_dir), "nation_id", "left"
    )
    return top_k(sales, [desc("spent"), "customer_id"], k).select(
        "position",
        "customer_id",
        "customer_name",
        "region",
        "order_count",
        money(col("spent")).alias("total_spent"),
    )


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending orders with a matching customer, numbered by ascending order date with nulls last."""
    pending = _read_orders(spark, data_dir).filter(col("status") == PENDING)
    pending = pending.withColumn("order_date", to_date("ordered_at"))
    with_customer = pending.join(_read_customers(spark, data_dir), "customer_id")
    return number_rows(
        with_customer, [*nulls_last("order_date"), "order_id"], like=pending
    ).select(
        "order_id",
        "position",
        "order_date",
        col("amount").alias("total_amount"),
        "customer_name",
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and total amount per status, without normalizing status values."""
    by_status = _read_orders(spark, data_dir).groupBy("status")
    return by_status.agg(
        count("*").alias("order_count"), total("amount").alias("total_amount")
    )


def orders_by_period(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count orders for last month, this month, the past seven days and this year, relative to ``as_of``."""
    periods = period_bounds(as_of)
    ordered_at = col("ordered_at")
    recent = _read_orders(spark, data_dir).filter(
        in_range(ordered_at, min(start for start, _ in periods.values()))
    )
    counts = recent.agg(
        *(
            count_if(in_range(ordered_at, *bounds)).alias(name)
            for name, bounds in periods.items()
        )
    )
    return counts.unpivot([], list(periods), "period", "order_count")


def buyers_year_over_year(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (1999, 2000)
) -> DataFrame:
    """Compare each buyer's order count and spend across two years, and label the buyer 'kept', 'lost' or 'new'."""
    placed_in = {year: in_year(col("ordered_at"), year) for year in years}
    earlier, later = years
    orders = _read_orders(spark, data_dir).filter(
        isnotnull("customer_id") & (placed_in[earlier] | placed_in[later])
    )
    buyers = orders.groupBy("customer_id").agg(
        *(count_if(placed_in[year]).alias(f"orders_{year}") for year in years),
        *(
            total(when(placed_in[year], col("amount"))).alias(f"spent_{year}")
            for year in years
        ),
    )
    movement = when(col(f"orders_{later}") == 0, "lost").when(
        col(f"orders_{earlier}") == 0, "new"
    )
    return buyers.withColumn("movement", movement.otherwise("kept"))


def buyer_sets(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (1999, 2000)
) -> DataFrame:
    """Count the union, intersection and difference of two years' buyers, as sets and multisets (one row per order)."""
    year_filters = [in_year(col("ordered_at"), year) for year in years]
    return set_operation_counts(
        _read_orders(spark, data_dir), ["customer_id"], *year_filters
    )


def lapsed_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, months: int = 12
) -> DataFrame:
    """Return customers with no orders since ``months`` before ``as_of``, including those who never ordered."""
    by_customer = _read_orders(spark, data_dir).groupBy("customer_id")
    history = by_customer.agg(
        count("*").alias("order_count"),
        to_date(F.max("ordered_at")).alias("last_order"),
    )
    last_order = col("last_order")
    as_of_date = lit(as_of)
    customers = _read_customers(spark, data_dir).join(history, "customer_id", "left")
    return customers.filter(
        last_order.isNull() | (last_order < date_shift(as_of_date, "month", -months))
    ).select(
        "customer_id",
        "customer_name",
        zero_if_null("order_count").alias("order_count"),
        last_order,
        units_elapsed("day", last_order, as_of_date).alias("idle_days"),
    )


def sales_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers, orders and sales (any status) per nation, with its percentage of all sales with a known nation."""
    by_customer = _read_orders(spark, data_dir).groupBy("customer_id")
    buyers = by_customer.agg(count("*").alias("orders"), F.sum("amount").alias("spent"))
    with_nation = buyers.join(_read_customers(spark, data_dir), "customer_id").join(
        _read_nation_regions(spark, data_dir), "nation_id"
    )
    nation_totals = with_nation.groupBy("nation").agg(
        count("*").alias("buyers"),
        F.sum("orders").alias("order_count"),
        total("spent").alias("sales"),
    )
    return add_percent_of_total(snapshot(nation_totals), "sales", "sales_pct")


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot order counts into one row per month and one column per day of the week."""
    day = col("day")
    daily = (
        _read_orders(spark, data_dir)
        .groupBy(to_date("ordered_at").alias("day"))
        .count()
        .filter(day.isNotNull())
    )
    labelled = daily.select(
        strftime(day, "%Y-%m").alias("month"),
        lower(strftime(day, "%A")).alias("name"),
        "count",
    )
    return (
        labelled.groupBy("month").pivot("name", list(WEEKDAYS)).sum("count").fillna(0)
    )


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of customers and suppliers, each with its nation and region."""
    suppliers = read_table(spark, data_dir, "supplier").select(
        "s_suppkey", "s_name", "s_nationkey"
    )
    sources = {"customer": _read_customers(spark, data_dir), "supplier": suppliers}
    partners = union_labelled(
        {k: df.toDF("partner_id", "name", "nation_id") for k, df in sources.items()},
        "kind",
    )
    return partners.join(_read_nation_regions(spark, data_dir), "nation_id").drop(
        "nation_id"
    )


def best_selling_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by line item count, ignoring quantity."""
    per_part = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(col("l_partkey").alias("p_partkey"))
        .count()
    )
    with_brand = per_part.join(
        read_table(spark, data_dir, "part").filter(isnotnull("p_brand")), "p_partkey"
    )
    brand_counts = with_brand.groupBy(col("p_brand").alias("brand")).agg(
        F.sum("count").alias("lines_sold")
    )
    return top_k(brand_counts, [desc("lines_sold"), "brand"], k)


def revenue_by_part_type(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Return revenue (list price times quantity) per part type, in total and in one column per supplier region.

    Sums are exact and rounded to cents once, at the end.
    """
    line_items = read_table(spark, data_dir, "lineitem").withColumn(
        "quantity", cents("l_quantity", 12)
    )
    parts = read_table(spark, data_dir, "part").withColumn(
        "price", cents("p_retailprice", 12)
    )
    revenue = col("revenue")
    per_supplier = (
        line_items.join(broadcast_if_small(parts), col("l_partkey") == col("p_partkey"))
        .groupBy(col("p_type").alias("part_type"), col("l_suppkey").alias("s_suppkey"))
        .agg(F.sum(col("price") * col("quantity")).alias("revenue"))
        .filter(revenue.isNotNull())
    )
    suppliers = read_table(spark, data_dir, "supplier").withColumnRenamed(
        "s_nationkey", "nation_id"
    )
    with_region = per_supplier.join(
        suppliers.join(_read_nation_regions(spark, data_dir), "nation_id"),
        "s_suppkey",
        "left",
    )
    region_totals = [
        total(when(col("region") == region, revenue)).alias(
            region.lower().replace(" ", "_")
        )
        for region in regions
    ]
    return with_region.groupBy("part_type").agg(
        total(revenue).alias("revenue"), *region_totals
    )


def chart_line(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Return a time series of order count and revenue at each grain. Periods without orders are zero-filled."""
    series = charts.build_time_series(
        _read_orders(spark, data_dir), to_date("ordered_at"), col("amount"), grains
    )
    return series.withColumnsRenamed({"row_count": "order_count", "total": "revenue"})


def chart_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Return a histogram of order amounts with equal-width bins."""
    histogram = charts.build_histogram(
        _read_orders(spark, data_dir), col("amount"), bins
    )
    return histogram.withColumnRenamed("row_count", "order_count")
