"""Common DataFrame helpers."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, posexplode


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames like ``union_all``, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters and branches use it.

    With a plain ``withColumn``, the optimizer would inline the expression into each of them. It never inlines
    the output of a generator, even one that yields a single row.
    """
    return df.withColumn(name, explode(array(expr)))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Aggregate ``df`` in a single scan, returning one row per struct of aggregates in ``agg_structs``."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))


def explode_numbered(
    df: DataFrame, array_col: Column | str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position. Null and empty arrays produce no rows."""
    return df.select(
        "*", posexplode(array_col).alias(position_col, element_col)
    ).withColumn(position_col, col(position_col) + 1)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Normalize column names so they need no quoting, adding numeric suffixes to case-insensitive duplicates."""
    used_names: dict[str, str] = {}
    for name in names:
        candidate = base_name = re.sub(r"[^0-9A-Za-z_]+", "_", name) or "_"
        suffix = 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())
