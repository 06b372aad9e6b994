"""Data integrity checks. Each reports violations, so valid data yields no rows (or only passing results)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from askframe.functions.text import empty_if_null
from askframe.operators.constraints import (
    ForeignKey,
    find_dependency_violations,
    count_rule_violations,
    find_orphan_keys,
    find_duplicate_keys,
)
from askframe.operators.frames import union_all, union_labelled
from askframe.session import SPARK_ERRORS, describe_error, map_concurrently
from askframe.sources.tables import literal_table, read_table

EXPECTED_ROWS = {
    "region": 5,
    "nation": 25,
    "orders": 15_000,
    "films": 400,
    "rentals": 4_000,
    "employees": 100,
    "bank_transactions": 100_000,
    "playlists": 18,
}

# Named row-level validation rules, keyed by table.
ROW_RULES = {
    "films": {
        "release year is plausible": "release_year BETWEEN 1901 AND 2155",
        "rating is known": "rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17')",
        "rate is not negative": "rental_rate >= 0",
    },
    "rentals": {
        "return follows rental": "return_date >= rental_date",
        "customer has an email": "customer_email IS NOT NULL",
    },
    "reservations": {
        "booked by check-in": "booking_date_key BETWEEN 19000101 AND check_in_date_key",
        "check-out follows check-in": "check_out_date_key > check_in_date_key",
        "total equals its parts": "total_revenue = total_room_revenue + food_bev_revenue + spa_revenue + other_revenue",
    },
    "fraud_alerts": {
        "severity is known": "severity IN ('Low', 'Medium', 'High', 'Critical')",
        "risk score is a fraction": "risk_score BETWEEN 0 AND 1",
    },
}

PRIMARY_KEYS = {
    "bank_transactions": ("transaction_id",),
    "fraud_alerts": ("alert_id",),
    "reservations": ("reservation_key",),
    "lineitem": ("l_orderkey", "l_linenumber"),
}

# (child table, foreign key) pairs.
FOREIGN_KEYS = (
    (
        "bank_transactions",
        ForeignKey(("account_id",), "bank_accounts", ("account_id",)),
    ),
    (
        "fraud_alerts",
        ForeignKey(("transaction_id",), "bank_transactions", ("transaction_id",)),
    ),
    ("employees", ForeignKey(("manager_id",), "employees", ("employee_id",))),
    ("film_copies", ForeignKey(("film_id",), "films", ("film_id",))),
    ("rentals", ForeignKey(("inventory_id",), "film_copies", ("inventory_id",))),
)

# Expected functional dependencies, as (table, determinant column, dependent column).
DEPENDENCIES = (
    ("bank_accounts", "customer_id", "customer_segment"),
    ("bank_accounts", "customer_id", "last_name"),
    ("fraud_alerts", "alert_id", "status"),
    ("reservations", "hotel_name", "hotel_city"),
)


def _concat_key_columns(columns: Sequence[str]) -> Column:
    return concat_ws(
        "|", *(empty_if_null(col(column).cast("string")) for column in columns)
    )


def verify_row_counts(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Check each table against its minimum row count. Unreadable tables fail without aborting the other checks."""

    def verify_table(table: str) -> tuple:
        try:
            row_count = read_table(spark, data_dir, table).count()
        except SPARK_ERRORS as error:
            return table, expected[table], None, False, describe_error(error)
        return table, expected[table], row_count, row_count >= expected[table], None

    schema = "table_name string, expected_min bigint, row_count bigint, passed boolean, error string"
    return literal_table(spark, map_concurrently(spark, verify_table, expected), schema)


def check_row_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Mapping[str, str]] = ROW_RULES,
) -> DataFrame:
    """Count violations of each rule in one scan per table. As with SQL CHECK constraints, a null result passes."""

    def check_table(table: str) -> DataFrame:
        conditions = {name: expr(condition) for name, condition in rules[table].items()}
        return count_rule_violations(read_table(spark, data_dir, table), conditions)

    return union_labelled({table: check_table(table) for table in rules})


def check_unique_keys(
    spark: SparkSession, data_dir: str, keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS
) -> DataFrame:
    """Find duplicate or null primary keys. ``distinct_rows`` is 1 for exact duplicates and higher for conflicts."""

    def check_table(table: str) -> DataFrame:
        return find_duplicate_keys(
            read_table(spark, data_dir, table), keys[table]
        ).select(
            lit(table).alias("table_name"),
            _concat_key_columns(keys[table]).alias("key_text"),
            "row_count",
            "distinct_rows",
        )

    return union_all(map_concurrently(spark, check_table, keys))


def check_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    foreign_keys: Sequence[tuple[str, ForeignKey]] = FOREIGN_KEYS,
) -> DataFrame:
    """Find orphaned foreign key values and count the rows that reference each."""
    return union_all(
        find_orphan_keys(
            read_table(spark, data_dir, table),
            read_table(spark, data_dir, fk.parent),
            fk,
        ).select(
            lit(table).alias("table_name"),
            lit("|".join(fk.columns)).alias("column_name"),
            _concat_key_columns(fk.columns).alias("missing_value"),
            "row_count",
        )
        for table, fk in foreign_keys
    )


def check_dependencies(
    spark: SparkSession,
    data_dir: str,
    dependencies: Sequence[tuple[str, str, str]] = DEPENDENCIES,
) -> DataFrame:
    """Find functional dependency violations (update anomalies): determinants with multiple dependent values."""
    return union_all(
        find_dependency_violations(
            read_table(spark, data_dir, table), [determinant], dependent
        ).select(
            lit(table).alias("table_name"),
            lit(determinant).alias("determinant"),
            lit(dependent).alias("dependent"),
            col(determinant).cast("string").alias("determinant_value"),
            "dependent_values",
            "row_count",
        )
        for table, determinant, dependent in dependencies
    )
