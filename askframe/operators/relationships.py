"""Infer candidate keys and foreign key relationships for tables with no declared constraints.

To avoid pairwise column joins, all values are unioned and each distinct value is mapped to the columns containing it.
Counting the values per list of columns gives the overlap of every column pair at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField

from askframe.functions.identity import to_canonical_string, row_hash
from askframe.operators.frames import quoted, union_all
from askframe.sources.scratch import snapshot
from askframe.sources.tables import literal_table


class Relationships(NamedTuple):
    """Inferred ``keys`` (``table_name``, ``column_name`` and distinct count ``values``) and the ``references`` to them."""

    keys: DataFrame
    references: DataFrame


def find_relationships(
    tables: Mapping[str, DataFrame], min_overlap_percent: int = 90
) -> Relationships:
    """Infer keys and references from the values of top-level string and bigint columns. Duplicate rows count once.

    A key is unique and non-null. Another column of the same type, in any table, references it if at least one and at
    least ``min_overlap_percent`` of its distinct values occur in the key, even by coincidence. All counts are exact.
    """
    if not tables:
        raise ValueError("There must be at least one table")
    candidate_fields = {
        name: [field for field in df.schema if _is_candidate(field)]
        for name, df in tables.items()
    }
    qualified_names = [
        (table, field.name) for table in tables for field in candidate_fields[table]
    ]
    cells_df = union_all(
        _cells(
            tables[t],
            {
                qualified_names.index((t, field.name)): field
                for field in candidate_fields[t]
            },
        )
        for t in tables
    )

    values_df = cells_df.groupBy("is_text", "value", "column").agg(
        (F.min("row") < F.max("row")).alias("repeats")
    )
    # The collected lists are bounded: each contains a column at most once.
    containing_columns = sort_array(collect_list(struct("column", "repeats"))).alias(
        "holders"
    )
    grouped_by_columns = (
        values_df.groupBy("is_text", "value")
        .agg(containing_columns)
        .groupBy("holders", isnull("value").alias("is_null"))
    )
    value_counts_df = snapshot(grouped_by_columns.count()).select(
        "*", inline("holders")
    )

    candidate_rows = (
        (column_id, *name) for column_id, name in enumerate(qualified_names)
    )
    candidates_df = literal_table(
        cells_df.sparkSession,
        candidate_rows,
        "column int, table_name string, column_name string",
    )
    column_stats_df = value_counts_df.groupBy("column").agg(
        F.sum(when(~col("is_null"), col("count"))).alias("values"),
        expr("any(repeats AND NOT is_null)").alias("repeats"),
        expr("NOT any(repeats OR is_null)").alias("is_key"),
    )
    columns_df = candidates_df.join(column_stats_df, "column", "left").fillna(
        {"values": 0, "is_key": True}
    )
    keys_df = columns_df.filter("is_key").select(
        "column", "table_name", "column_name", "values"
    )

    pairs_df = value_counts_df.filter("NOT is_null").select(
        "column", explode("holders.column").alias("parent"), "count"
    )
    overlaps_df = (
        pairs_df.filter("column <> parent")
        .groupBy("column", "parent")
        .agg(F.sum("count").alias("matched_values"))
    )
    parent_keys_df = keys_df.toDF(
        "parent", "parent_table", "parent_column", "parent_values"
    )
    matched_df = overlaps_df.join(columns_df, "column").join(parent_keys_df, "parent")
    references_df = matched_df.filter(
        col("matched_values") * 100 >= col("values") * min_overlap_percent
    ).select(
        col("table_name").alias("child_table"),
        col("column_name").alias("child_column"),
        "parent_table",
        "parent_column",
        col("values").alias("child_values"),
        "matched_values",
        "parent_values",
        when(col("repeats"), "many_to_one")
        .otherwise("one_to_one")
        .alias("cardinality"),
    )
    return Relationships(keys_df.drop("column"), references_df)


def _is_candidate(field: StructField) -> bool:
    return isinstance(field.dataType, (StringType, LongType))


def _cells(df: DataFrame, fields_by_id: Mapping[int, StructField]) -> DataFrame:
    """Unpivot the given fields into a string ``value``, its ``column`` ID and a hash of the source ``row``."""
    cell_structs = (
        struct(
            lit(column_id).alias("column"),
            lit(isinstance(field.dataType, StringType)).alias("is_text"),
            to_canonical_string(col(quoted(field.name)), field.dataType).alias("value"),
        )
        for column_id, field in fields_by_id.items()
    )
    cell_array = array(*cell_structs).cast(
        "array<struct<column: int, is_text: boolean, value: string>>"
    )
    return df.select(
        row_hash(struct("*")).alias("row"), cell_array.alias("cells")
    ).select("row", inline("cells"))
