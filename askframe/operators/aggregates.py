"""Compute aggregates and attach them to their source rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct

from askframe.functions.numbers import zero_if_null, safe_divide
from askframe.operators.frames import union_labelled
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery, avoiding a join or an unpartitioned window."""
    return df.agg(aggregate).scalar()


def join_on_group(
    df: DataFrame, aggregates_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``aggregates_df``, which has one row per group, using null-safe equality on the group keys.

    Spark cannot split a skewed key in a join that directly follows an aggregation on that key, and it overestimates
    the aggregate's size. Materializing the aggregate first avoids both problems.
    """
    materialized = broadcast_if_small(snapshot(aggregates_df))
    joined = df.join(
        materialized,
        [df[column].eqNullSafe(materialized[column]) for column in by],
        how,
    )
    return joined.drop(*(materialized[column] for column in by))


def add_percent_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's ``value_col`` as a percentage of the column's sum, or null if that sum is 0."""
    return df.withColumn(
        output_col,
        100 * safe_divide(col(value_col), global_aggregate(df, F.sum(value_col))),
    )


def flag_above_average(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Add ``above_overall`` and ``above_group`` flags for values strictly above the overall and group means.

    Compares value * count with the sum, which is exact for decimals, unlike computing the mean. Neither flag
    is ever null, and ``above_group`` is false for rows with a null group key.
    """
    aggregates = [F.sum(value_col).alias("_sum"), F.count(value_col).alias("_count")]
    group_stats = (
        df.filter(col(by).isNotNull())
        .groupBy(by)
        .agg(struct(*aggregates).alias("_group"))
    )
    joined = join_on_group(df, group_stats, [by], "left").withColumn(
        "_all", global_aggregate(df, struct(*aggregates))
    )

    def is_above_mean(scope: str) -> Column:
        return coalesce(
            col(value_col) * col(f"{scope}._count") > col(f"{scope}._sum"), lit(False)
        )

    return joined.select(
        *df.columns,
        is_above_mean("_all").alias("above_overall"),
        is_above_mean("_group").alias("above_group"),
    )


def count_children(
    parents: DataFrame, children: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add each parent's child count, or 0 if it has none. Children are pre-aggregated before the shuffle."""
    counts = children.groupBy(*on).agg(F.count("*").alias(output_col))
    return parents.join(counts, list(on), "left").withColumn(
        output_col, zero_if_null(output_col)
    )


def set_operation_counts(
    df: DataFrame, columns: Sequence[str], left_filter: Column, right_filter: Column
) -> DataFrame:
    """Compute all six set operations between two filtered subsets of ``df`` with one scan and one shuffle.

    Returns one row per ``operation`` and result value, with its multiplicity in ``copies``. Nulls compare as equal.
    """
    aggregates = count_if(left_filter).alias("_left"), count_if(right_filter).alias(
        "_right"
    )
    counts = df.filter(left_filter | right_filter).groupBy(*columns).agg(*aggregates)
    left, right = col("_left"), col("_right")
    multiplicities = {
        "union_all": left + right,
        "intersect_all": least(left, right),
        "except_all": left - right,
        "union": lit(1),
        "intersect": (left > 0) & (right > 0),
        "except": right == 0,
    }
    wide_df = counts.select(
        *columns,
        *(count.cast("bigint").alias(name) for name, count in multiplicities.items()),
    )
    long_df = wide_df.unpivot(
        list(columns), list(multiplicities), "operation", "copies"
    )
    return long_df.filter(col("copies") > 0).select("operation", *columns, "copies")


def count_rows_per_table(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its ``row_count``, including empty tables."""
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        label_col,
    )
