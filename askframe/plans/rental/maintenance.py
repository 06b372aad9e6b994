"""Rental table maintenance jobs. Each publishes new versions under ``target`` without modifying its input."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, when

from askframe.functions.dates import utc_midnight
from askframe.functions.numbers import zero_if_null
from askframe.operators.aggregates import count_children
from askframe.operators.mutations import (
    cascade_key_updates,
    delete_where,
    classify_deletes,
    update_where,
)
from askframe.operators.windows import number_rows
from askframe.sources.tables import read_table
from askframe.sources.warehouse import REJECT_REASON_COLUMN, Warehouse

log = logging.getLogger(__name__)


def discount_old_films(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    before_year: int = 2020,
    factor: Decimal = Decimal("0.9"),
    changed_at: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Discount the rental rate of older films and set their ``last_update``. Returns the updated price list."""
    assignments = {"rental_rate": F.round(col("rental_rate") * lit(factor), 2)}
    is_old = col("release_year") < before_year
    films = update_where(
        read_table(spark, data_dir, "films"), is_old, assignments, changed_at
    )
    stored_films = Warehouse(spark, target).replace("films", films)
    return stored_films.select(
        "film_id", "title", "release_year", "rental_rate", "last_update"
    )


def purge_returned_rentals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    before: date = date(2025, 7, 1),
) -> DataFrame:
    """Delete rentals returned before the cutoff date (UTC), including their payments. Open rentals are always kept.

    Returns the remaining rentals. The deleted count is logged and saved in the version's notes as ``purged_rentals``.
    """
    rentals = read_table(spark, data_dir, "rentals")
    is_old = col("return_date") < lit(utc_midnight(before))
    with Warehouse(spark, target).publish() as draft:
        remaining = draft.replace("rentals", delete_where(rentals, is_old))
        draft.notes["purged_rentals"] = rentals.filter(is_old).count()
    log.info("Deleted %d rentals", draft.notes["purged_rentals"])
    payment_count = zero_if_null(array_size("payments")).alias("payment_count")
    return remaining.select(
        "rental_id", "rental_date", "customer_id", "return_date", payment_count
    )


def retire_copies(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    before_year: int = 2010,
) -> DataFrame:
    """Delete copies of old films unless referenced by a rental. Returns the outcome for each candidate copy."""
    copies = read_table(spark, data_dir, "film_copies")
    old_films = read_table(spark, data_dir, "films").filter(
        col("release_year") < before_year
    )
    delete_candidates = copies.join(old_films, "film_id", "left_semi").select(
        "inventory_id", "film_id"
    )
    with Warehouse(spark, target).publish() as draft:
        outcomes = classify_deletes(
            delete_candidates, read_table(spark, data_dir, "rentals"), ["inventory_id"]
        )
        outcomes = draft.replace("retired_copies", outcomes)
        draft.replace(
            "film_copies",
            copies.join(
                outcomes.filter("outcome = 'deleted'"), "inventory_id", "left_anti"
            ),
        )
    return outcomes


def renumber_films(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign sequential film IDs from 1 in title order and cascade them to the copies. Returns the ID mapping.

    Orphaned copies are rejected, since their old film ID may now belong to another film.
    """
    films = read_table(spark, data_dir, "films")
    titles = films.select(col("film_id").alias("old_film_id"), "title")
    with Warehouse(spark, target).publish() as draft:
        id_mapping = draft.replace(
            "film_id_changes",
            number_rows(titles, ["title", "old_film_id"], "new_film_id"),
        )

        def remap_film_ids(df: DataFrame) -> DataFrame:
            return cascade_key_updates(
                df, "film_id", id_mapping, "old_film_id", "new_film_id"
            )

        draft.replace("films", remap_film_ids(films).drop("is_orphan"))
        copies = remap_film_ids(read_table(spark, data_dir, "film_copies"))
        checked_copies = copies.withColumn(
            REJECT_REASON_COLUMN, when(col("is_orphan"), "unknown film")
        ).drop("is_orphan")
        valid_copies = draft.replace_checked("film_copies", checked_copies)
    copy_counts = count_children(
        id_mapping,
        valid_copies.selectExpr("film_id AS new_film_id"),
        ["new_film_id"],
        "copies",
    )
    return copy_counts.select("old_film_id", "new_film_id", "title", "copies")
