"""Load hotel bookings into a star schema with one fact table and four dimensions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from askframe.functions.numbers import total
from askframe.loaders.report import write_load_report
from askframe.operators.ranking import first_per_group
from askframe.session import map_concurrently
from askframe.sources.layout import repartition_for_write, hash_bucket
from askframe.sources.tables import broadcast_if_small, read_table
from askframe.sources.warehouse import Version, Warehouse

ROWS_PER_BUCKET = 2_000_000

FACT_TABLE = "fact_reservations"
MIN_HOTEL_BUCKETS = 8

# Each dimension's key column, followed by its attribute columns.
DIMENSIONS = {
    "dim_hotel": ("hotel_key", "hotel_name", "hotel_city", "star_rating"),
    "dim_room_type": ("room_type_key", "room_type_name"),
    "dim_guest": ("guest_key", "guest_name", "loyalty_tier"),
    "dim_channel": ("channel_key", "channel_name", "channel_type", "commission_rate"),
}


def load_hotel_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load bookings into a star schema, dimensions first, and return per-hotel totals from the stored tables.

    Each hotel's facts are stored in one ``hotel_bucket`` partition, sorted by hotel and check-in date. Unlike with a
    bucketed table, read and write parallelism scales with partition size, so a skewed hotel key causes no stragglers.
    """
    bookings = read_table(spark, data_dir, "reservations")
    num_buckets = max(MIN_HOTEL_BUCKETS, math.ceil(bookings.count() / ROWS_PER_BUCKET))
    facts = bookings.drop(
        *(
            attribute
            for _, *attributes in DIMENSIONS.values()
            for attribute in attributes
        )
    )
    facts = facts.withColumn("hotel_bucket", hash_bucket("hotel_key", num_buckets))
    with Warehouse(spark, target).publish() as draft:
        map_concurrently(
            spark,
            lambda name: draft.replace(
                name, _build_dimension(bookings, DIMENSIONS[name])
            ),
            DIMENSIONS,
        )
        draft.replace(
            FACT_TABLE,
            repartition_for_write(
                facts, ["hotel_bucket"], ["hotel_key", "check_in_date_key"]
            ),
            ["hotel_bucket"],
        )
        draft.notes[FACT_TABLE] = {"buckets": num_buckets}
        write_load_report(draft, "hotel", [*DIMENSIONS, FACT_TABLE])
    return _totals_per_hotel(draft)


def _build_dimension(bookings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per key with the attributes from its latest booking, breaking ties by highest attribute values."""
    key, *attributes = columns
    variants = bookings.groupBy(*columns).agg(
        F.max("reservation_key").alias("last_used")
    )
    return first_per_group(
        variants, [key], [desc(name) for name in ("last_used", *attributes)]
    ).select(*columns)


def _totals_per_hotel(version: Version) -> DataFrame:
    facts = version.read(FACT_TABLE).join(
        broadcast_if_small(version.read("dim_room_type")), "room_type_key"
    )
    facts = facts.join(broadcast_if_small(version.read("dim_channel")), "channel_key")
    per_guest = facts.groupBy("hotel_key", "guest_key").agg(
        count("*").alias("fact_rows"),
        F.sum("nights_stayed").alias("nights"),
        F.sum("total_revenue").alias("revenue"),
    )
    by_hotel = per_guest.join(version.read("dim_guest"), "guest_key").groupBy(
        "hotel_key"
    )
    hotel_totals = by_hotel.agg(
        F.sum("fact_rows").alias("fact_rows"),
        count("*").alias("guests"),
        F.sum("nights").alias("nights"),
        total("revenue").alias("total_revenue"),
    )
    return (
        version.read("dim_hotel")
        .select("hotel_key", "hotel_name", "hotel_city")
        .join(hotel_totals, "hotel_key")
    )
