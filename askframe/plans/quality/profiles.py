"""Table profiles computed from the data, for domains with no declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from askframe.operators import profiling
from askframe.operators.frames import union_labelled
from askframe.session import map_concurrently
from askframe.sources.tables import discover_table

BANK_TABLES = ("bank_accounts", "bank_transactions", "fraud_alerts")
LARGEST_TABLES = ("bank_transactions", "reservations")
SAMPLED_COLUMNS = {
    "films": ("film_id", "title", "description", "rating"),
    "product_feed": ("*",),
    "film_copies": ("*",),
}


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    profile_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    results = map_concurrently(
        spark,
        lambda name: profile_fn(name, discover_table(spark, data_dir, name)),
        tables,
    )
    return union_labelled(dict(zip(tables, results)))


def profile_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = BANK_TABLES
) -> DataFrame:
    """Return each column's data type, null count, exact distinct count and value range."""
    return _profile_tables(
        spark, data_dir, tables, lambda _, df: profiling.column_profile(df)
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LARGEST_TABLES
) -> DataFrame:
    """Return each column's value count and approximate distinct count, for tables too costly to profile exactly."""
    return _profile_tables(
        spark, data_dir, tables, lambda _, df: profiling.distinct_estimates(df)
    )


def value_domains(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = BANK_TABLES,
    max_values: int = 20,
) -> DataFrame:
    """List the distinct values of low-cardinality string columns, so queries can filter on the exact literals."""
    return _profile_tables(
        spark,
        data_dir,
        tables,
        lambda _, df: profiling.small_value_sets(df, max_values),
    )


def sample_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, Sequence[str]] = SAMPLED_COLUMNS,
) -> DataFrame:
    """Return a header and three sample rows per table as short tab-separated lines, for use as model context."""

    def sample_table(name: str, df: DataFrame) -> DataFrame:
        return profiling.sample_lines(df.select(*columns[name]))

    return _profile_tables(spark, data_dir, columns, sample_table)
