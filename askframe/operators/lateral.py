"""Lateral lookups (as-of joins and range sums), in which each outer row defines its own bound.

A regular join pairs every outer row with all inner rows for its key before filtering, which is quadratic on a hot key.
Instead, both sides are unioned into one ordered sequence per key. Each outer row is sorted at its bound, where a window
reads the preceding inner rows or their running totals. Long sequences are split into blocks, and only each block's
last rows and totals are carried forward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from askframe.operators.frames import quoted, union_all
from askframe.operators.windows import SplitWindow
from askframe.sources.scratch import snapshot
from askframe.sources.tables import is_broadcastable


def join_latest_before(
    outer_df: DataFrame,
    inner_df: DataFrame,
    key_col: str,
    bound_col: str,
    order_by: Sequence[str],
    n: int = 1,
    inclusive: bool = False,
    how: Literal["left", "inner"] = "left",
    rank_col: str = "recency",
) -> DataFrame:
    """As-of join each outer row on ``key_col`` to the latest ``n`` inner rows before its ``bound_col``.

    The first ``order_by`` column is compared with the bound, and may equal it if ``inclusive``; the others break ties,
    nulls first. The result has the outer columns, ``rank_col`` (1 for the latest), and the inner columns except the
    join key. Null keys, bounds and times never match. An unmatched outer row is returned once, with nulls, unless
    ``how`` is 'inner'. Duplicate rows are preserved on both sides.
    """
    if n < 1 or how not in ("left", "inner"):
        raise ValueError("n must be at least 1, and how either 'left' or 'inner'")
    join_key, event_time, *tiebreakers = (
        col(quoted(name)) for name in (key_col, *order_by)
    )
    tiebreaker_cols = [f"tie_{i}" for i in range(len(tiebreakers))]
    payload = struct(*(quoted(name) for name in inner_df.columns if name != key_col))
    candidates_df = inner_df.select(
        join_key, event_time, lit(not inclusive), payload, *tiebreakers
    )
    candidates_df = candidates_df.toDF(
        "key", "time", "is_second", "offer", *tiebreaker_cols
    )
    probes_df = outer_df.select(
        join_key, quoted(bound_col), lit(inclusive), struct("*")
    )
    probes_df = _materialize_with_row_ids(
        probes_df.toDF("key", "time", "is_second", "asker")
    )

    combined_df = union_all(
        [
            _materialize_with_row_ids(_prefilter_inner_rows(candidates_df, probes_df)),
            probes_df,
        ]
    )
    window = SplitWindow(
        combined_df, "key", ["time", "is_second", *tiebreaker_cols, "number"]
    )
    windowed_df = window.apply(
        combined_df, previous={"found": (col("offer"), n)}
    ).filter(isnotnull("asker"))
    explode_fn = posexplode_outer if how == "left" else posexplode
    exploded_df = windowed_df.select(
        "asker", explode_fn(array_compact("found")).alias("age", "found")
    )
    return exploded_df.select("asker.*", (col("age") + 1).alias(rank_col), "found.*")


def add_range_totals(
    outer_df: DataFrame,
    inner_df: DataFrame,
    key_col: str,
    start: Column,
    end: Column,
    time_col: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add ``sums`` to each outer row, over the inner rows with the same ``key_col`` and a time in ``[start, end)``.

    Each sum is the difference of two running totals, so it is exact for integers and decimals. It is 0 if there is
    nothing to sum, such as for a null key or bound. Duplicate rows are preserved on both sides.
    """
    join_key = col(quoted(key_col)).alias("key")
    sum_cols = [f"sum_{i}" for i in range(len(sums))]
    value_exprs = (expr.alias(name) for name, expr in zip(sum_cols, sums.values()))
    candidates_df = inner_df.select(
        join_key,
        col(quoted(time_col)).alias("time"),
        *value_exprs,
        lit(True).alias("is_second"),
    )
    bound_exprs = (
        when(start < end, bound).alias(name)
        for name, bound in {"start": start, "end": end}.items()
    )
    probes_df = _materialize_with_row_ids(
        outer_df.select(join_key, *bound_exprs, struct("*").alias("asker"))
    )
    endpoints_df = probes_df.selectExpr(
        "key",
        "number",
        "stack(2, start, -1, NULL, end, 1, asker) AS (time, sign, asker)",
    )

    combined_df = union_all(
        [
            _materialize_with_row_ids(_prefilter_inner_rows(candidates_df, probes_df)),
            endpoints_df.withColumn("is_second", lit(False)),
        ]
    )
    window = SplitWindow(combined_df, "key", ["time", "is_second", "number", "sign"])
    running_totals = {f"{name}_so_far": col(name) for name in sum_cols}
    windowed_df = window.apply(combined_df, running=running_totals).filter(
        ~col("is_second")
    )
    is_end = col("sign") > 0
    signed_totals = (
        when(is_end, col(total)).otherwise(-col(total)) for total in running_totals
    )
    range_sums = (
        F.sum(total).alias(name) for name, total in zip(sum_cols, signed_totals)
    )
    totals_df = windowed_df.groupBy("number").agg(
        first("asker", ignorenulls=True).alias("asker"), *range_sums
    )
    return totals_df.select(
        "asker.*", *(col(sum_col).alias(name) for sum_col, name in zip(sum_cols, sums))
    )


def _prefilter_inner_rows(candidates_df: DataFrame, probes_df: DataFrame) -> DataFrame:
    """Drop inner rows with a null key or time. If the outer side is small, also drop unmatched keys before any shuffle."""
    candidates_df = candidates_df.filter("key IS NOT NULL AND time IS NOT NULL")
    return (
        candidates_df.join(broadcast(probes_df.select("key").distinct()), "key", "semi")
        if is_broadcastable(probes_df)
        else candidates_df
    )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize rows with a unique ID in ``number``, so that even long runs of duplicates can be split into blocks."""
    return snapshot(df.withColumn("number", monotonically_increasing_id()))
