"""Operators for parsing and flattening JSON documents."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    is_variant_null,
    isnotnull,
    lit,
    map_keys,
    schema_of_variant_agg,
    size,
    struct,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from askframe.functions.json_values import Json
from askframe.operators.frames import (
    aggregate_to_rows,
    compute_once,
    sanitize_column_names,
)

PARSED_COLUMN = "_parsed"
DOCUMENT = Json(PARSED_COLUMN, "$[0]")
UNREADABLE_BODY = "unreadable_body"
_JSON_KEY = "json_key"


def parse_documents(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a string column for access through ``DOCUMENT``, which is defined if the string is exactly one JSON value.

    Spark stops parsing after the first value, so it would accept ``{} and more``. To reject trailing content, the
    string is wrapped in an array with its own hash as a final sentinel, which is only reached if nothing follows.
    """
    # Duplicate keys are valid JSON and the last value is used, but Spark rejects them unless this is enabled.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(","), sentinel.cast("string"), lit("]")
    )
    parsed_df = compute_once(df, PARSED_COLUMN, try_parse_json(wrapped_json))
    return compute_once(
        parsed_df,
        PARSED_COLUMN,
        when(
            try_variant_get(PARSED_COLUMN, "$[1]", "bigint") == sentinel,
            col(PARSED_COLUMN),
        ),
    )


def parse_bundles(bundles_df: DataFrame, dataset: str) -> DataFrame:
    """Parse the files of one dataset, each shaped ``{table: [rows]}``, keeping their ``file_id``.

    A file that is not a JSON object has no tables. Its raw text is kept in ``unreadable_body``, which is otherwise null.
    """
    files_df = parse_documents(bundles_df.filter(col("dataset") == dataset), "body")
    return files_df.select(
        "file_id",
        PARSED_COLUMN,
        when(~DOCUMENT.is_object(), col("body")).alias(UNREADABLE_BODY),
    )


def count_field_presence(
    df: DataFrame, json_col: str, paths: Sequence[str]
) -> DataFrame:
    """For each dotted ``path``, count the JSON objects in which it is absent, is JSON null, or has a value."""
    objects_df = parse_documents(df, json_col).filter(DOCUMENT.is_object())
    path_counts = []
    for path in paths:
        value = DOCUMENT[path].value()
        present_count = count(value)
        null_count = count_if(is_variant_null(value))
        path_counts.append(
            struct(
                lit(path).alias("path"),
                (count("*") - present_count).alias("absent_count"),
                null_count.alias("null_count"),
                (present_count - null_count).alias("value_count"),
            )
        )
    return aggregate_to_rows(objects_df, path_counts)


def expand_json_keys(df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Return one row per valid document and one VARIANT column per distinct top-level key, most frequent first.

    A non-object document is stored whole in ``value``. Keys are sanitized into unique column names, and each
    column's metadata records the original key.
    """
    documents_df = parse_documents(df, json_col).filter(isnotnull(PARSED_COLUMN))
    cell_map = coalesce(DOCUMENT.members(), create_map(lit("value"), DOCUMENT.value()))
    cells_df = compute_once(documents_df, "_cells", cell_map)
    key_counts_df = (
        cells_df.select(explode(map_keys("_cells")).alias("name"))
        .groupBy("name")
        .count()
    )
    json_keys = [
        name
        for name, _ in sorted(
            key_counts_df.collect(), key=lambda row: (-row["count"], row.name)
        )
    ]
    return cells_df.select(
        key_col,
        *(
            try_element_at("_cells", lit(json_key)).alias(
                name, metadata={_JSON_KEY: json_key}
            )
            for json_key, name in zip(
                json_keys, sanitize_column_names([key_col, *json_keys])[1:]
            )
        ),
    )


def json_to_table(
    df: DataFrame, variant_col: str, leading_keys: Sequence[str] = ()
) -> DataFrame:
    """Flatten materialized, parsed JSON into columns: ``leading_keys`` first, then the other keys sorted by name.

    Non-object values go into ``value``. Each column is cast to the common type of its values, or else stays VARIANT.
    """
    document = Json(col(variant_col))
    cells_df = compute_once(
        df,
        "_cells",
        coalesce(document.members(), create_map(lit("value"), document.value())),
    )
    inferred_types = dict(
        cells_df.select(explode("_cells"))
        .groupBy("key")
        .agg(schema_of_variant_agg("value"))
        .collect()
    )
    json_keys = list(dict.fromkeys([*leading_keys, *sorted(inferred_types)])) or [
        "value"
    ]

    def cast_to_inferred_type(key: str) -> Column:
        data_type = re.sub(
            r"\bVOID\b(?!:)",
            "STRING",
            inferred_types.get(key, "VOID").replace("OBJECT<", "STRUCT<"),
        )
        return try_element_at("_cells", lit(key)).try_cast(
            data_type.replace("STRUCT<>", "VARIANT")
        )

    return cells_df.select(*map(cast_to_inferred_type, json_keys)).toDF(
        *sanitize_column_names(json_keys)
    )


def unpivot_cells(wide_df: DataFrame, key_col: str) -> DataFrame:
    """Unpivot the output of ``expand_json_keys`` to one row per non-null cell, with its JSON type and scalar value."""
    json_fields = [field for field in wide_df.schema if _JSON_KEY in field.metadata]
    map_args = [
        arg
        for field in json_fields
        for arg in (lit(field.metadata[_JSON_KEY]), col(field.name))
    ]
    cell_map = (
        create_map(*map_args) if map_args else lit(None).cast("map<string, variant>")
    )
    cell = col("cell")
    json_type = col("json_type")
    cells_df = wide_df.select(
        key_col, explode(cell_map).alias("column_name", "cell")
    ).filter(cell.isNotNull())
    return (
        compute_once(cells_df, "json_type", Json(cell).kind())
        .filter(json_type != "null")
        .select(
            key_col,
            "column_name",
            "json_type",
            when(json_type.isin("string", "boolean"), cell.cast("string")).alias(
                "text_value"
            ),
            when(json_type == "number", cell.cast("double")).alias("number_value"),
            when(json_type == "array", size(Json(cell).elements()))
            .when(json_type == "object", size(Json(cell).members()))
            .alias("member_count"),
        )
    )
