"""Salted outer joins for skewed data, where one key, or null, accounts for a large share of either table.

Spark can split a hot key only if the opposite side can be replicated, and an outer side cannot: each replica could be
emitted as unmatched. However, a key that is hot on one side is known to exist there, so its rows on the other side
always have a match. Those rows are replicated to every salt bucket of the key, and unmatched replicas are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from askframe.functions.identity import row_hash
from askframe.operators.constraints import any_null
from askframe.operators.frames import quoted, union_all
from askframe.session import shuffle_width
from askframe.sources.scratch import snapshot

# Keys with fewer rows than this are not worth salting.
MIN_PIECE_ROWS = 10_000
_SPLITS_PER_TASK = 2
_SAMPLES_PER_SPLIT = 100


def outer_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: Literal["full", "left", "right"] = "full",
) -> DataFrame:
    """Return the rows of a standard outer join as ``left`` and ``right`` structs, with null for a missing side.

    Join keys containing a null never match. Each side is shuffled once but is counted and sampled first, so snapshot
    expensive or nondeterministic inputs. Sampling affects only partitioning, not the result.
    """
    if not on or how not in ("full", "left", "right"):
        raise ValueError("An outer join needs a key, and is 'full', 'left' or 'right'")
    keys = [f"key_{i}" for i in range(len(on))]
    sides = {"left": left, "right": right}
    sides = {
        side: df.select(*map(quoted, on), struct("*")).toDF(*keys, side)
        for side, df in sides.items()
    }
    hot_keys_df = union_all(
        _find_hot_keys(df, keys, f"{side}_pieces") for side, df in sides.items()
    )
    # Safe to broadcast: each hot key exceeds one salt bucket, so there are only a few per shuffle partition.
    hot_keys_df = broadcast(
        snapshot(
            hot_keys_df.groupBy(*keys).agg(
                *(F.max(f"{s}_pieces").alias(f"{s}_pieces") for s in sides)
            )
        )
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        num_salts, other_num_salts = (
            coalesce(f"{s}_pieces", lit(1)) for s in (side, other_side)
        )
        # The partition ID spreads out duplicate rows and is stable across task retries.
        salt_hash = xxhash64(row_hash(col(side)), spark_partition_id())
        salt = (
            when(any_null(keys), salt_hash)
            .when(num_salts > 1, pmod(salt_hash, num_salts))
            .otherwise(0)
        )
        return (
            sides[side]
            .join(hot_keys_df, keys, "left")
            .select(
                *keys,
                side,
                salt.alias(f"{side}_piece"),
                explode(sequence(lit(0), other_num_salts - 1)).alias(
                    f"{other_side}_piece"
                ),
                when(other_num_salts > 1, True).alias(f"needs_{other_side}"),
            )
        )

    joined_df = salt_and_replicate("left", "right").join(
        salt_and_replicate("right", "left"), [*keys, "left_piece", "right_piece"], how
    )
    replica_missing_left, replica_missing_right = (
        isnull(side) & isnotnull(f"needs_{side}") for side in sides
    )
    return joined_df.filter(~replica_missing_left & ~replica_missing_right).select(
        *sides
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str] = (),
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Compare two tables row by row using a full outer join.

    The result has the ``key`` columns, a ``side`` of 'both' or '<name>_only', both rows as structs aliased to
    ``names``, and ``<column>_differs`` for each of ``compare_cols``. That flag uses null-safe comparison, and is
    null for unmatched rows.
    """
    left_row = col("left")
    right_row = col("right")
    side = (
        when(right_row.isNull(), f"{names[0]}_only")
        .when(left_row.isNull(), f"{names[1]}_only")
        .otherwise("both")
    )

    def differs(column: str) -> Column:
        return when(
            left_row.isNotNull() & right_row.isNotNull(),
            ~left_row[column].eqNullSafe(right_row[column]),
        )

    return outer_join(left, right, key).select(
        *(
            coalesce(left_row[column], right_row[column]).alias(column)
            for column in key
        ),
        side.alias("side"),
        left_row.alias(names[0]),
        right_row.alias(names[1]),
        *(differs(column).alias(f"{column}_differs") for column in compare_cols),
    )


def _find_hot_keys(df: DataFrame, keys: list[str], pieces: str) -> DataFrame:
    rows_per_salt = max(
        MIN_PIECE_ROWS,
        math.ceil(df.count() / (_SPLITS_PER_TASK * shuffle_width(df.sparkSession))),
    )
    samples_per_salt = min(_SAMPLES_PER_SPLIT, rows_per_salt)
    sample_df = (
        df.select(*keys)
        .filter(~any_null(keys))
        .sample(samples_per_salt / rows_per_salt, seed=0)
    )
    return (
        sample_df.groupBy(*keys)
        .agg(ceil(count("*") / samples_per_salt).alias(pieces))
        .filter(col(pieces) > 1)
    )
