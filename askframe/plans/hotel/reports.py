"""Hotel reports. Each row counts as a booking, even with a duplicate key. Revenue excludes cancellations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, explode

from askframe.functions.dates import date_from_key, month_start
from askframe.functions.numbers import mean, money, rounded_percentage, total
from askframe.operators import charts
from askframe.operators.calendar import build_calendar
from askframe.operators.ranking import top_k
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

# The nights that hotels sell at weekend rates, and the fixed holidays as (month, day).
WEEKEND = ("Friday", "Saturday", "Sunday")
HOLIDAYS = ((1, 1), (7, 4), (12, 25))

DATE_KEYS = ("check_in_date_key", "check_out_date_key", "booking_date_key")
VALID_DATE_KEY_RANGE = (1900_01_01, 2100_12_31)


def _read_uncancelled_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reservations").filter(~col("is_cancelled"))


def revenue_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count and total, room and food revenue per hotel, summing each revenue column as stored."""
    by_hotel = _read_uncancelled_reservations(spark, data_dir).groupBy(
        "hotel_key", "hotel_name", "hotel_city", "star_rating"
    )
    return by_hotel.agg(
        count("*").alias("bookings"),
        total("total_revenue").alias("total_revenue"),
        total("total_room_revenue").alias("room_revenue"),
        total("food_bev_revenue").alias("food_revenue"),
    )


def channel_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count, revenue and exact commission per booking channel."""
    by_channel = _read_uncancelled_reservations(spark, data_dir).groupBy(
        "channel_key", "channel_name", "channel_type", "commission_rate"
    )
    return by_channel.agg(
        count("*").alias("bookings"),
        total("total_revenue").alias("total_revenue"),
        money(F.sum("total_revenue") * col("commission_rate"), scale=4).alias(
            "commission_paid"
        ),
    )


def guest_lifetime_value(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` guests by total spend across all hotels, with their stay and night counts."""
    by_guest = _read_uncancelled_reservations(spark, data_dir).groupBy(
        "guest_key", "guest_name", "loyalty_tier"
    )
    guests = by_guest.agg(
        count("*").alias("stays"),
        F.sum("nights_stayed").alias("nights"),
        total("total_revenue").alias("lifetime_value"),
    )
    return top_k(
        guests, [desc("lifetime_value"), "guest_key", "guest_name", "loyalty_tier"], k
    )


def average_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean nightly rate (averaged over bookings, not nights) and room revenue per room type."""
    by_room_type = _read_uncancelled_reservations(spark, data_dir).groupBy(
        "room_type_key", "room_type_name"
    )
    return by_room_type.agg(
        count("*").alias("bookings"),
        mean("room_rate").alias("avg_daily_rate"),
        total("total_room_revenue").alias("room_revenue"),
    )


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of cancelled bookings per channel."""
    by_channel = read_table(spark, data_dir, "reservations").groupBy(
        "channel_key", "channel_name", "channel_type"
    )
    counts = by_channel.agg(
        count("*").alias("bookings"), count_if("is_cancelled").alias("cancellations")
    )
    return counts.withColumn(
        "cancellation_pct", rounded_percentage(col("cancellations"), col("bookings"))
    )


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    weekend: Sequence[str] = WEEKEND,
    holidays: Sequence[tuple[int, int]] = HOLIDAYS,
) -> DataFrame:
    """Rebuild ``dim_date`` as a contiguous date range covering every valid date referenced by a booking."""
    date_key = col("date_key")
    date_keys = read_table(spark, data_dir, "reservations").select(
        explode(array(*DATE_KEYS)).alias("date_key")
    )
    calendar = build_calendar(
        date_keys.filter(date_key.between(*VALID_DATE_KEY_RANGE)),
        date_from_key(date_key),
        weekend,
        holidays,
    )
    return Warehouse(spark, target).replace("dim_date", calendar)


def chart_bar(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    quarters: Sequence[int] = (1, 2),
    k: int = 10,
) -> DataFrame:
    """Return grouped bar chart data of the top ``k`` hotels' revenue in the given quarters, by check-in date."""

    def is_check_in_during(quarter: int) -> Column:
        start_date = date(year, 3 * quarter - 2, 1)
        end_date = month_start(start_date, 3) - timedelta(days=1)
        return col("check_in_date_key").between(
            int(f"{start_date:%Y%m%d}"), int(f"{end_date:%Y%m%d}")
        )

    series = {f"Q{quarter}": is_check_in_during(quarter) for quarter in quarters}
    bars = charts.build_grouped_bars(
        _read_uncancelled_reservations(spark, data_dir),
        "hotel_key",
        "hotel_name",
        "total_revenue",
        series,
        k,
    )
    return bars.withColumn("revenue", money(col("total_revenue"))).drop("total_revenue")
