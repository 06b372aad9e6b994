"""Aggregate full tables into chart data. Rendering is left to the caller."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    make_interval,
    sequence,
    struct,
    when,
)

from askframe.functions.dates import date_floor
from askframe.functions.numbers import (
    money,
    zero_if_null,
    safe_divide,
    truncating_divide,
)
from askframe.operators.aggregates import global_aggregate
from askframe.operators.ranking import top_k
from askframe.sources.tables import literal_table

# Period length for each time series grain, as (months, days).
_GRAIN_STEPS = {
    "day": (0, 1),
    "week": (0, 7),
    "month": (1, 0),
    "quarter": (3, 0),
    "year": (12, 0),
}


def build_grouped_bars(
    df: DataFrame,
    category_col: str,
    label_col: str,
    value_col: str,
    series: Mapping[str, Column],
    k: int,
) -> DataFrame:
    """Return the top ``k`` categories by total across all series, with one row per ``position`` and ``series``.

    ``series`` maps each series name to its filter condition. A category with several labels uses the minimum label.
    """
    in_any_series = greatest(*series.values(), lit(False))
    series_sums = [
        zero_if_null(F.sum(when(condition, col(value_col)))).alias(name)
        for name, condition in series.items()
    ]
    # Taking the min of a string forces a sort-based aggregation, so pre-aggregate without it first.
    per_label = (
        df.filter(in_any_series).groupBy(category_col, label_col).agg(*series_sums)
    )
    per_category = per_label.groupBy(category_col).agg(
        F.min(label_col).alias(label_col), *(F.sum(n).alias(n) for n in series)
    )
    top_categories = top_k(per_category, [desc(sum(map(col, series))), category_col], k)
    long_df = top_categories.unpivot(
        ["position", category_col, label_col], list(series), "series", value_col
    )
    return long_df.select("position", "series", category_col, label_col, value_col)


def build_time_series(
    df: DataFrame, date_col: Column, amount_col: Column, grains: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and ``total`` per ``grain`` and ``period_start``, filling gaps with zeros.

    Rows are aggregated by day first, so the size of all later steps is bounded by the date range.
    """
    dated = df.select(date_col.alias("day"), amount_col.alias("amount")).filter(
        isnotnull("day")
    )
    daily = dated.groupBy("day").agg(
        count("*").alias("row_count"), F.sum("amount").alias("total")
    )
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            date_floor(col("day"), grain).alias("start"),
            lit(_GRAIN_STEPS[grain][0]).alias("months"),
            lit(_GRAIN_STEPS[grain][1]).alias("days"),
        )
        for grain in grains
    ]
    periods = (
        daily.select(inline(array(*period_structs)), "row_count", "total")
        .groupBy("grain", "start", "months", "days")
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
    )
    day_before_next = date_sub(
        lead("start").over(Window.partitionBy("grain").orderBy("start")), 1
    )
    date_ranges = periods.withColumn("end", coalesce(day_before_next, "start"))
    period_starts = sequence(
        "start", "end", make_interval(months="months", days="days")
    )
    has_rows = col("period_start") == col("start")
    return date_ranges.withColumn("period_start", explode(period_starts)).select(
        "grain",
        "period_start",
        zero_if_null(when(has_rows, col("row_count"))).alias("row_count"),
        money(zero_if_null(when(has_rows, col("total")))).alias("total"),
    )


def build_pie_slices(
    df: DataFrame, category_col: str, max_slices: int = 6, other_label: str = "Other"
) -> DataFrame:
    """Count rows per non-null category, merging any categories beyond ``max_slices`` into the last slice."""
    counts = (
        df.filter(isnotnull(category_col))
        .groupBy(col(category_col).alias("label"))
        .count()
    )
    total_count = global_aggregate(df, count(category_col))
    top_categories = top_k(counts, [desc("count"), "label"], max_slices).withColumn(
        "whole", total_count
    )
    remaining_count = col("whole") - F.sum("count").over(Window.orderBy("position"))
    is_other_slice = (col("position") == max_slices) & (remaining_count > 0)
    slices = top_categories.select(
        "position",
        when(is_other_slice, other_label).otherwise(col("label")).alias("label"),
        (col("count") + when(is_other_slice, remaining_count).otherwise(0)).alias(
            "row_count"
        ),
        "whole",
    )
    return slices.withColumn(
        "share_pct", 100 * safe_divide(col("row_count"), col("whole"))
    ).drop("whole")


def build_histogram(df: DataFrame, value_col: Column, bins: int) -> DataFrame:
    """Return the ``row_count`` in each of ``bins`` equal-width bins of an integer or decimal column.

    Each bin includes its lower edge, and the last also includes its upper edge. Binning uses exact arithmetic, so
    rounding never puts a boundary value in the wrong bin. If all values are equal, there is a single bin.
    """
    values = df.select(value_col.alias("value")).filter(isnotnull("value"))
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        min_value, max_value, bins = 0, 0, 0
    elif min_value == max_value:
        bins = 1
    lower_bound = lit(min_value)
    value_range = lit(max_value - min_value)
    bin_index = (
        truncating_divide((col("value") - lower_bound) * bins, value_range)
        if bins > 1
        else lit(0)
    )
    counts = values.groupBy(least(bin_index + 1, lit(bins)).alias("bin_no")).count()
    edges = [
        float(Fraction(min_value) + Fraction(max_value - min_value) * n / max(bins, 1))
        for n in range(bins + 1)
    ]
    all_bins = literal_table(
        df.sparkSession,
        zip(range(1, bins + 1), edges, edges[1:]),
        "bin_no int, lower_edge double, upper_edge double",
    )
    return all_bins.join(counts, "bin_no", "left").select(
        *all_bins.columns, zero_if_null("count").alias("row_count")
    )
