"""Global row ranking with a distributed least-significant-digit (LSD) radix sort.

Each pass is a stable counting sort. Rows are counted by digit and by block of the current order. Prefix sums of these
counts, ordered by digit, give each (digit, block) group its offset in the next order. Work is partitioned by digit and
block, which avoids skew even when all rows share a digit. Each pass is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from askframe.llm.columns import ROW_COLUMN, unpack_row, pack_row
from askframe.session import shuffle_width
from askframe.sources.scratch import counted_snapshot, snapshot

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 18


def radix_ranks(
    df: DataFrame,
    keys: Sequence[Column],
    digit_bits: int = DIGIT_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based ``rank`` column in ascending order of the integer ``keys``, which must not be null.

    Apply ``bitwise_not`` to a key to sort it descending. Ties get consecutive ranks. Block size is capped at
    ``block_rows`` and at the average number of rows per shuffle partition.
    """
    if not keys or not 1 <= digit_bits <= 16 or block_rows < 1:
        raise ValueError(
            "Give at least one key, digits of 1 to 16 bits, and blocks of at least one row"
        )
    key_cols = {f"key_{index}": key.cast("long") for index, key in enumerate(keys)}
    # Initial positions are arbitrary and have gaps. Materializing them keeps them stable across task retries.
    position = monotonically_increasing_id().alias("position")
    rows, row_count = counted_snapshot(
        df.select(
            pack_row(df), *(key.alias(name) for name, key in key_cols.items()), position
        )
    )
    block_rows = min(
        block_rows, math.ceil(row_count / shuffle_width(df.sparkSession)) or 1
    )
    key_stats = rows.agg(
        *(array(F.min(name), F.max(name), count_if(isnull(name))) for name in key_cols)
    ).first()
    if any(null_count for *_, null_count in key_stats):
        raise ValueError("A key is null")

    digits = [
        digit
        for name, stats in zip(key_cols, key_stats)
        for digit in _extract_digits(col(name), *stats[:2], digit_bits)
    ]
    for digit in reversed(digits or [lit(0)]):
        rows = snapshot(_counting_sort(rows, digit, block_rows))
    return unpack_row(
        rows.select(ROW_COLUMN, "position"), {"rank": col("position") + 1}
    )


def _extract_digits(
    key: Column, min_key: int | None, max_key: int | None, digit_bits: int
) -> Iterator[Column]:
    """Yield the digits that can vary within the key range, most significant first. The first digit is signed."""
    if min_key == max_key:
        return
    top_shift = next(
        shift
        for shift in range(0, 64, digit_bits)
        if (max_key >> shift) - (min_key >> shift) < 1 << digit_bits
    )
    yield shiftright(key, top_shift)
    for shift in reversed(range(0, top_shift, digit_bits)):
        yield shiftright(key, shift).bitwiseAND((1 << digit_bits) - 1)


def _counting_sort(df: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Reassign each row's 0-based ``position``, ordering by ``digit`` and then by current position."""
    bucketed = df.withColumns(
        {"digit": digit, "block": expr(f"position DIV {block_rows}")}
    )
    block_counts = bucketed.groupBy("digit", "block").agg(count("*").alias("rows"))
    digit_counts = block_counts.groupBy("digit").agg(F.sum("rows").alias("rows"))
    # Safe to broadcast: there is one row per digit value, regardless of table size.
    starts = broadcast(
        digit_counts.select(
            "digit", _count_preceding_rows(Window.orderBy("digit")).alias("start")
        )
    )
    offset = col("start") + _count_preceding_rows(
        Window.partitionBy("digit").orderBy("block")
    )
    offsets = block_counts.join(starts, "digit").select(
        "digit", "block", offset.alias("offset")
    )

    local_index = (
        row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    )
    ranked = bucketed.join(offsets.hint("merge"), ["digit", "block"]).withColumn(
        "position", col("offset") + local_index
    )
    return ranked.select(*df.columns)


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("rows").over(window) - col("rows")
