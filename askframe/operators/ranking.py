"""Top-k rows of a table or of each group. End every ``order_by`` with a unique key for deterministic results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    md5,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from askframe.operators.aggregates import join_on_group, global_aggregate
from askframe.operators.frames import quoted
from askframe.sources.scratch import snapshot

# Pages that end within this many rows use top-k instead of a full sort.
MAX_TOP_K_ROWS = 10_000


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a leading 1-based ``position``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page: int, page_size: int
) -> DataFrame:
    """Return the given 1-based page, with each row's ``position`` and the ``total_rows`` across all pages.

    Deep pages use a distributed sort to avoid moving all preceding rows into a single partition.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    page_end = page * page_size
    position = col("position").cast("bigint")
    numbered_df = (
        top_k(df, order_by, page_end)
        if page_end <= MAX_TOP_K_ROWS
        else _sort_with_positions(df, order_by)
    )
    page_df = numbered_df.filter(position.between(page_end - page_size + 1, page_end))
    return page_df.withColumns(
        {"position": position, "total_rows": global_aggregate(df, count("*"))}
    )


def _sort_with_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a global ``position``. Range partitions are sorted and numbered in parallel; only their sizes go to one task."""
    id_exprs = spark_partition_id().alias(
        "_range"
    ), monotonically_increasing_id().alias("_place")
    sorted_df = snapshot(df.orderBy(*order_by).select("*", *id_exprs))
    partition_stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last_place")
    # Safe to broadcast: there is one row per shuffle partition.
    with_offsets_df = sorted_df.join(
        broadcast(partition_stats_df.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets_df.select(
        (col("_place") + col("_shift")).alias("position"), *map(quoted, df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies this limit before the shuffle, so each task emits at most ``n`` rows even for a skewed group.
    """
    numbered_df = df.withColumn(
        position_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered_df.filter(col(position_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, group_cols, order_by, 1, "_position").drop("_position")


def top_ranks(
    df: DataFrame, group_col: str, value_col: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the rows whose non-null ``value_col`` ranks among the ``n`` highest in their group, including ties.

    Distinct values are ranked instead of rows, to avoid moving a large number of ties into a single partition.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(count("*").alias("_ties"))
    )
    descending_order = [desc(value_col)]
    top_values_df = top_per_group(value_counts_df, [group_col], descending_order, n)
    preceding_count = F.sum("_ties").over(
        Window.partitionBy(group_col).orderBy(*descending_order)
    ) - col("_ties")
    ranks_df = top_values_df.select(
        group_col, value_col, (preceding_count + 1).alias(rank_col)
    ).filter(col(rank_col) <= n)
    return join_on_group(df, ranks_df, [group_col, value_col]).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def deterministic_sample(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    """Sample the rows with the smallest MD5 digests of ``key_col``. The result is reproducible regardless of row order."""
    return df.orderBy(md5(col(key_col).cast("string")), key_col).limit(sample_size)
