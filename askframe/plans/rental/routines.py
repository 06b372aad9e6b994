"""SQL routines for inventory, balances and rewards, over ``rentals``, ``film_copies`` and ``films``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.agent.routines import Routine
from askframe.agent.sandbox import Sandbox
from askframe.functions.dates import MICROS_PER_DAY
from askframe.sources.tables import read_table

RENTAL_TABLES = ("rentals", "film_copies", "films")

_COPIES_SQL = """
    SELECT c.inventory_id
    FROM film_copies c
    {kind} JOIN (SELECT DISTINCT inventory_id FROM rentals WHERE return_date IS NULL) USING (inventory_id)
    WHERE c.film_id = of_film AND c.store_id = at_store"""

# Spark decorrelates this subquery by joining the ledger to the distinct values of arguments not directly equated
# to a column. Comparing bitwise complements keeps the customer ID among those arguments, giving an equi-join on
# the customer instead of a cross join with every requested timestamp.
_BALANCE_SQL = f"""
    SELECT coalesce(sum(amount), 0)
    FROM (
        SELECT r.customer_id, r.rental_date AS booked_at, f.rental_rate + greatest(0, try_subtract(
            unix_micros(r.return_date) - unix_micros(r.rental_date), try_multiply(f.rental_duration, {MICROS_PER_DAY})
        ) DIV {MICROS_PER_DAY}) AS amount
        FROM rentals r JOIN film_copies c USING (inventory_id) JOIN films f USING (film_id)
        UNION ALL
        SELECT r.customer_id, payment.payment_date, -payment.amount
        FROM rentals r LATERAL VIEW explode(r.payments) AS payment
    ) ledger
    WHERE ~ledger.customer_id = ~of_customer AND ledger.booked_at <= at_time"""

# Arguments are applied only after the monthly aggregation, so all calls share a single scan of the payments.
_REWARDS_SQL = """
    SELECT customer_id, contact.customer_name, contact.customer_email, payment_count, total_paid
    FROM (
        SELECT r.customer_id, trunc(payment.payment_date, 'MONTH') AS paid_in,
               count(*) AS payment_count, sum(payment.amount) AS total_paid
        FROM rentals r LATERAL VIEW explode(r.payments) AS payment
        GROUP BY ALL
    ) JOIN (
        SELECT customer_id, max_by(struct(customer_name, customer_email), rental_id) AS contact
        FROM rentals
        GROUP BY customer_id
    ) USING (customer_id)
    WHERE paid_in = add_months(trunc(as_of, 'MONTH'), -3)
      AND payment_count > if(min_payments <= 0, raise_error('min_payments must be greater than zero'), min_payments)
      AND total_paid > if(min_amount <= 0, raise_error('min_amount must be greater than zero'), min_amount)"""

RENTAL_ROUTINES = (
    Routine(
        "inventory_in_stock",
        "of_copy BIGINT",
        "BOOLEAN",
        "whether a copy has no rental that is still open.",
        ("rentals",),
        "SELECT count(*) = 0 FROM rentals r WHERE r.inventory_id = of_copy AND r.return_date IS NULL",
    ),
    Routine(
        "inventory_held_by_customer",
        "of_copy BIGINT",
        "BIGINT",
        "the customer of a copy's latest open rental; null if it is in stock.",
        ("rentals",),
        """SELECT max_by(r.customer_id, struct(r.rental_date, r.rental_id))
           FROM rentals r WHERE r.inventory_id = of_copy AND r.return_date IS NULL""",
    ),
    Routine(
        "film_in_stock",
        "of_film BIGINT, at_store BIGINT",
        "TABLE (inventory_id BIGINT)",
        "the copies of a film that are on a store's shelf.",
        ("rentals", "film_copies"),
        _COPIES_SQL.format(kind="ANTI"),
    ),
    Routine(
        "film_not_in_stock",
        "of_film BIGINT, at_store BIGINT",
        "TABLE (inventory_id BIGINT)",
        "a store's copies of a film that are out.",
        ("rentals", "film_copies"),
        _COPIES_SQL.format(kind="SEMI"),
    ),
    Routine(
        "get_customer_balance",
        "of_customer BIGINT, at_time TIMESTAMP",
        "DECIMAL(38, 2)",
        "what a customer owes at a time: rental fees, plus 1.00 per whole day that a return was late, minus payments.",
        RENTAL_TABLES,
        _BALANCE_SQL,
    ),
    Routine(
        "rewards_report",
        "min_payments BIGINT, min_amount DECIMAL(38, 2), as_of DATE",
        "TABLE (customer_id BIGINT, customer_name STRING, customer_email STRING, payment_count BIGINT,"
        " total_paid DECIMAL(38, 2))",
        "the customers whose payments in the month three months before a day exceed both thresholds, each above zero.",
        ("rentals",),
        _REWARDS_SQL,
    ),
)

OPEN_RENTAL_REVIEW_SQL = """
    SELECT r.rental_id, r.customer_id, inventory_held_by_customer(r.inventory_id) AS holder_id,
           (SELECT count(*) FROM film_in_stock(c.film_id, c.store_id)) AS copies_in,
           (SELECT count(*) FROM film_not_in_stock(c.film_id, c.store_id)) AS copies_out,
           get_customer_balance(r.customer_id, date_trunc('MONTH', r.rental_date) + INTERVAL 1 MONTH) AS balance
    FROM rentals r JOIN film_copies c ON c.inventory_id = r.inventory_id
    WHERE r.return_date IS NULL"""

MONTHLY_REWARDS_SQL = """
    SELECT report_month, rewarded.*
    FROM (SELECT DISTINCT add_months(trunc(rental_date, 'MONTH'), 3) AS report_month FROM rentals),
         LATERAL rewards_report(1, 5.00, report_month) rewarded"""


def create_rental_sandbox(spark: SparkSession, data_dir: str) -> Sandbox:
    """Create a SQL sandbox with access to the rental tables and routines."""
    return Sandbox(
        spark,
        {name: read_table(spark, data_dir, name) for name in RENTAL_TABLES},
        RENTAL_ROUTINES,
    )


def call_rental_routines(
    spark: SparkSession, data_dir: str, statement: str = OPEN_RENTAL_REVIEW_SQL
) -> DataFrame:
    """Validate and run SQL that calls the rental routines, with no row limit.

    The default query lists each open rental with the copy's current holder, the film's stock counts at that store,
    and the customer's balance at the end of the rental month.
    """
    return create_rental_sandbox(spark, data_dir).select(statement, max_rows=None)


def monthly_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rewards routine for each month with rentals via a lateral join. Reports are dated three months later."""
    return call_rental_routines(spark, data_dir, MONTHLY_REWARDS_SQL)
