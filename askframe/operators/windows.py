"""Skew-resistant running sums, totals and lag values over ordered groups of any size.

A standard window sends a whole group to one task. Here each large group is range-partitioned into blocks using
sampled split points. Window functions run per block, and the results are then combined with the aggregates
carried over from preceding blocks. Split points only affect how work is distributed, never the result. They are
literals in the query plan, so a retried task sees the same blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    from_json,
    get,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from askframe.functions.numbers import zero_if_null
from askframe.operators.frames import union_all
from askframe.session import shuffle_width

# Groups up to this size are not worth splitting. An ungrouped table is, since it would run in a single task.
MIN_BLOCK_ROWS = 20_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 32
_BLOCK_COLUMN = "_block"


class SplitWindow:
    """A window partitioned ``by`` one column, or over the whole table, in ascending ``order`` with nulls first.

    ``like`` is counted and sampled eagerly to find the split points. It only needs a distribution similar to the
    window's input, so pass the cheapest such DataFrame, for example the one before a join or ``distinct``.
    There are at most about four split points per shuffle task, regardless of data size.
    """

    def __init__(
        self,
        like: DataFrame,
        by: str | None,
        order: Sequence[Column | str],
        min_block_rows: int | None = None,
    ):
        self._by = [by] if by else []
        self._order = [
            col(column) if isinstance(column, str) else column for column in order
        ]
        sort_columns = [*map(col, self._by), *self._order]
        self._place = struct(
            *(column.alias(f"_{index}") for index, column in enumerate(sort_columns))
        )

        split_points = self._sample_cuts(
            like, min_block_rows or (MIN_BLOCK_ROWS if by else _SAMPLES_PER_BLOCK)
        )
        self._levels = _build_search_tree_levels(
            [point["_place"] for point in split_points],
            like.select(self._place).schema[0].dataType,
        )
        self.cut_count = len(split_points)
        self.in_split_group = (
            _is_in_null_safe(by, {point[by] for point in split_points})
            if by
            else lit(True)
        )

    def apply(
        self,
        df: DataFrame,
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, tuple[Column, int]] | None = None,
        keep_blocks: bool = False,
    ) -> DataFrame:
        """Add the named window columns. ``order`` must uniquely identify each row within its group.

        * ``running``: the cumulative sum of a value up to and including the current row, or 0 if all are null.
        * ``totals``: the sum over the whole group, or 0 if all values are null.
        * ``previous``: for ``(value, n)``, an array of the last ``n`` non-null values before the current row,
          newest first and padded with nulls.
        """
        running, totals, previous = running or {}, totals or {}, previous or {}
        values = {
            **running,
            **totals,
            **{name: value for name, (value, _) in previous.items()},
        }
        lag_depths = {name: depth for name, (_, depth) in previous.items()}
        rows = self._with_block(df).withColumns(values)

        block_window = self.blocks().orderBy(*self._order)
        running_frame = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_frame = block_window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        result = rows.withColumns(
            {name: zero_if_null(F.sum(name).over(running_frame)) for name in running}
            | {name: zero_if_null(F.sum(name).over(full_frame)) for name in totals}
            | {
                name: _lag_array(name, depth, block_window)
                for name, depth in lag_depths.items()
            }
            | {
                f"_seen_{name}": count(name).over(preceding_frame)
                for name in lag_depths
            }
        )
        if self.cut_count:
            carryover = self._carry(
                rows.filter(self.in_split_group), running, totals, lag_depths
            )
            join_condition = [
                col(name).eqNullSafe(col(f"_carry_{name}"))
                for name in [*self._by, _BLOCK_COLUMN]
            ]
            # Safe to broadcast: one row per block of a split group, so at most two per split point.
            result = result.join(
                broadcast(carryover), join_condition, "left"
            ).withColumns(
                {
                    name: col(name) + zero_if_null(f"_carry_{name}")
                    for name in [*running, *totals]
                }
                | {
                    name: _fill_lags_across_blocks(name, depth)
                    for name, depth in lag_depths.items()
                }
            )
        return result.select(
            *df.columns, *values, *([_BLOCK_COLUMN] if keep_blocks else [])
        )

    def blocks(self) -> WindowSpec:
        """Return the per-block window spec. Using it on a ``keep_blocks`` result needs no extra shuffle."""
        return Window.partitionBy(*self._by, _BLOCK_COLUMN)

    def _sample_cuts(self, like: DataFrame, min_block_rows: int) -> list:
        row_count = like.count()
        target_blocks = _BLOCKS_PER_TASK * shuffle_width(like.sparkSession)
        block_rows = max(min_block_rows, math.ceil(row_count / target_blocks))
        if row_count <= block_rows:
            return []
        stride = min(_SAMPLES_PER_BLOCK, block_rows)
        sample = like.select(*self._by, self._place.alias("_place")).sample(
            stride / block_rows, seed=0
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self._by).orderBy("_place")
        )
        split_points = sample.withColumn("_number", row_number).filter(
            col("_number") % stride == 0
        )
        return (
            split_points.orderBy("_place")
            .select(*self._by, to_json("_place").alias("_place"))
            .collect()
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add a block ID by binary search: the number of split points before the row, or 0 in unsplit groups."""
        df = df.withColumns(
            {_BLOCK_COLUMN: lit(0), "_place": when(self.in_split_group, self._place)}
        )
        for level in self._levels:
            right_branch = when(
                col("_place") > get(level, col(_BLOCK_COLUMN)), 1
            ).otherwise(0)
            df = df.withColumn(_BLOCK_COLUMN, col(_BLOCK_COLUMN) * 2 + right_branch)
        return df.drop("_place")

    def _carry(
        self, rows: DataFrame, running: Mapping, totals: Mapping, lag_depths: Mapping
    ) -> DataFrame:
        """Compute each block's carryover from the other blocks in its group. All columns are prefixed ``_carry_``."""
        block_keys = [*self._by, _BLOCK_COLUMN]
        summaries = []
        if running or totals:
            summaries.append(
                rows.groupBy(*block_keys).agg(
                    *(F.sum(name).alias(name) for name in [*running, *totals])
                )
            )
        for name, depth in lag_depths.items():
            recency = F.row_number().over(
                self.blocks().orderBy(*(column.desc() for column in self._order))
            )
            tail_rows = (
                rows.filter(col(name).isNotNull())
                .withColumn("_age", recency)
                .filter(col("_age") <= depth)
            )
            newest_first = sort_array(collect_list(struct("_age", name)))[name]
            summaries.append(
                tail_rows.groupBy(*block_keys).agg(newest_first.alias(name))
            )
        if not (running or totals):
            summaries.append(rows.select(*block_keys).distinct())
        merge_exprs = [
            first(name, ignorenulls=True).alias(name)
            for name in [*running, *totals, *lag_depths]
        ]
        per_block = union_all(summaries).groupBy(*block_keys).agg(*merge_exprs)

        group_window = Window.partitionBy(*self._by)
        preceding_frame = group_window.orderBy(_BLOCK_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = per_block.withColumns(
            {name: F.sum(name).over(preceding_frame) for name in running}
            | {
                name: F.sum(name).over(group_window) - zero_if_null(name)
                for name in totals
            }
            | {
                name: F.slice(
                    flatten(
                        array_compact(
                            _lag_array(name, depth, group_window.orderBy(_BLOCK_COLUMN))
                        )
                    ),
                    1,
                    depth,
                )
                for name, depth in lag_depths.items()
            }
        )
        return carryover.toDF(*(f"_carry_{name}" for name in carryover.columns))


def _build_search_tree_levels(
    split_points: list[str], sort_key_type: DataType
) -> list[Column]:
    """Arrange sorted, JSON-encoded split points into binary search tree levels: median, quartiles, and so on."""
    strides = [1 << power for power in reversed(range(len(split_points).bit_length()))]
    levels = [
        "[" + ",".join(split_points[stride - 1 :: 2 * stride]) + "]"
        for stride in strides
    ]
    return [from_json(lit(level), ArrayType(sort_key_type)) for level in levels]


def _is_in_null_safe(column: str, values: set) -> Column:
    in_values = (
        col(column).isin(list(values - {None})) if values - {None} else lit(False)
    )
    return in_values | col(column).isNull() if None in values else in_values


def _lag_array(name: str, depth: int, window: WindowSpec) -> Column:
    return array(
        *(
            expr(f"lag(`{name}`, {offset}) IGNORE NULLS").over(window)
            for offset in range(1, depth + 1)
        )
    )


def _fill_lags_across_blocks(name: str, depth: int) -> Column:
    """Return the lag values from the row's own block, filling missing ones from preceding blocks."""
    local_lags = col(name)
    carried_lags = col(f"_carry_{name}")
    local_count = least(col(f"_seen_{name}"), lit(depth)).cast("int")
    return array(
        *(
            coalesce(local_lags[index], get(carried_lags, index - local_count))
            for index in range(depth)
        )
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    by: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or per group, without a single-partition sort.

    ``order`` is ascending; negate a numeric column to sort descending, and see ``nulls_last``. ``df`` is evaluated
    more than once, so snapshot it if it is expensive to compute. For ``like``, see ``SplitWindow``.
    """
    return SplitWindow(df if like is None else like, by, order).apply(
        df, running={name: lit(1)}
    )


def nulls_last(column: str) -> list[Column]:
    """Return ``SplitWindow`` sort expressions that order a column ascending with nulls last."""
    return [isnull(column), col(column)]


def add_moving_totals(
    df: DataFrame,
    by: str,
    time: str,
    tiebreak: str,
    value: str,
    last_rows: int,
    span: timedelta,
) -> DataFrame:
    """Deduplicate rows and add sums of ``value`` within each group, ordered by ``time`` and ``tiebreak``.

    ``group_total`` covers the whole group, ``running_total`` all rows up to and including the current one,
    ``last_rows_total`` the ``last_rows`` rows ending with it, and ``span_total`` the inclusive range from ``span``
    before its timestamp to that timestamp. ``time``, ``tiebreak`` and ``value`` must not be null.
    """
    span_micros = span // timedelta(microseconds=1)
    amount, micros = col(value), col("_micros")
    with_micros = df.withColumn("_micros", unix_micros(time))
    deduplicated = with_micros.distinct()

    # A time range can cover many blocks, so split groups use a running sum of deltas: each amount is added at its
    # timestamp and subtracted just after the span ends. Delta rows have a null tiebreak and sort before data rows.
    add_delta = struct(micros.alias("_micros"), amount.alias("_change"))
    subtract_delta = struct(
        (micros + span_micros + 1).alias("_micros"), (-amount).alias("_change")
    )
    exploded_deltas = inline(array(add_delta, subtract_delta))
    window = SplitWindow(
        with_micros.select(by, tiebreak, exploded_deltas),
        by,
        ["_micros", tiebreak],
        2 * MIN_BLOCK_ROWS,
    )
    deltas = deduplicated.filter(window.in_split_group).select(by, exploded_deltas)
    deltas = deltas.groupBy(by, "_micros").agg(F.sum("_change").alias("_change"))
    with_totals = window.apply(
        deduplicated.unionByName(deltas, allowMissingColumns=True),
        running={"running_total": amount, "_changes": col("_change")},
        totals={"group_total": amount},
        previous={"_earlier": (amount, last_rows - 1)} if last_rows > 1 else None,
        keep_blocks=True,
    )

    # Subtracting two cumulative sums takes linear time, whereas Spark recomputes a sliding frame for every row.
    def cumulative_sum(offset: int) -> Column:
        frame = (
            window.blocks()
            .orderBy(micros)
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return zero_if_null(F.sum(amount).over(frame))

    span_total = when(window.in_split_group, col("_changes")).otherwise(
        cumulative_sum(0) - cumulative_sum(-span_micros - 1)
    )
    last_rows_total = sum(
        (zero_if_null(col("_earlier")[index]) for index in range(last_rows - 1)), amount
    )
    return with_totals.select(
        *df.columns,
        "group_total",
        "running_total",
        last_rows_total.alias("last_rows_total"),
        span_total.alias("span_total"),
    ).filter(col(tiebreak).isNotNull())
