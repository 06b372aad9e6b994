"""Parse rows from a SQL dump's INSERT statements and COPY blocks as strings, then cast them to the table schema."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from askframe.loaders.dump_schema import (
    LITERAL_PATTERN,
    IDENTIFIER_PATTERN,
    QUALIFIED_NAME_PATTERN,
    DeclaredColumn,
    unquoted,
)
from askframe.operators.frames import compute_once
from askframe.sources.sql_scripts import COPY_END
from askframe.sources.warehouse import REJECT_REASON_COLUMN

INSERT = (
    rf"(?i)\AINSERT\s++INTO\s++{QUALIFIED_NAME_PATTERN}(?:\(([^)]*+)\))?\s*+VALUES\s*+"
)
COPY = rf"(?i)\ACOPY\s++{QUALIFIED_NAME_PATTERN}(?:\(([^)]*+)\))?\s*+FROM\s++stdin\s*+;"

_ROW_PATTERN = rf"\(\s*+{LITERAL_PATTERN}(?:\s*+,\s*+{LITERAL_PATTERN})*+\s*+\)"
_NEXT_ROW_PATTERN = rf"\G(?:\A|(?!\A)\s*+,\s*+){_ROW_PATTERN}"
_NEXT_LITERAL_PATTERN = rf"\G[\s,(]*+({LITERAL_PATTERN})"

# Backslash escapes for control characters in a COPY block.
_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
_NUMERIC_ESCAPE_PATTERN = r"(?<!\\)(?:\\\\)*+\\(?:[0-7]|x\p{XDigit})"


def parse_statement_values(statements: DataFrame) -> DataFrame:
    """Parse each INSERT and COPY, adding its column ``names``, ``rows`` of strings and reject reason (``problem``).

    The input must have a ``kind`` column and a ``code`` column with comments stripped. No table schema is required.
    """
    code = col("code")
    is_insert = col("kind") == "insert"
    is_copy = col("kind") == "copy"
    column_list = when(is_insert, regexp_extract(code, INSERT, 2)).when(
        is_copy, regexp_extract(code, COPY, 2)
    )
    insert_body = regexp_replace(code, INSERT, "")
    copy_body = regexp_replace(code, rf"\A[^\n]*+|\r?{COPY_END}|\r(?=\n|\z)", "")
    with_body = compute_once(
        statements, "body", when(is_insert, insert_body).when(is_copy, copy_body)
    )
    body = col("body")
    with_body = compute_once(
        with_body,
        "tuples",
        when(is_insert, regexp_extract_all(body, lit(_NEXT_ROW_PATTERN), 0)),
    )

    def parse_insert_row(row: Column) -> Column:
        return transform(
            regexp_extract_all(row, lit(_NEXT_LITERAL_PATTERN), 1), _parse_sql_literal
        )

    def parse_copy_line(line: Column) -> Column:
        raw_fields = split(line, "\t")
        return when(
            line.contains("\\"), transform(raw_fields, _parse_copy_field)
        ).otherwise(raw_fields)

    insert_rows = transform("tuples", parse_insert_row)
    copy_rows = transform(
        regexp_extract_all(body, lit(r"\n([^\n]*+)"), 1), parse_copy_line
    )
    has_invalid_values = is_insert & ((body == "") | (array_join("tuples", "") != body))
    reject_reason = when(has_invalid_values, "the values are not rows of literals")
    return with_body.withColumns(
        {
            "names": transform(
                regexp_extract_all(column_list, lit(IDENTIFIER_PATTERN), 0), unquoted
            ),
            "rows": when(is_insert, insert_rows).when(is_copy, copy_rows),
            REJECT_REASON_COLUMN: reject_reason.when(
                is_copy & body.rlike(_NUMERIC_ESCAPE_PATTERN),
                "numeric escapes are not supported",
            ),
        }
    ).drop("body", "tuples")


def extract_typed_rows(
    statements: DataFrame, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Explode one table's ``parse_statement_values`` output and cast the values to the declared column types.

    Returns each ``row`` struct with its ``file``, ``place`` and reject reason (``problem``), if any.
    """
    declared_names = [column.name.lower() for column in columns]
    input_names = when(size("names") > 0, col("names")).otherwise(lit(declared_names))
    positions = array(
        *(array_position(input_names, name).cast("int") for name in declared_names)
    )
    with_positions = compute_once(statements, "places", positions).withColumn(
        "width", size(input_names)
    )
    exploded = with_positions.select(
        "file",
        "place",
        REJECT_REASON_COLUMN,
        "places",
        "width",
        explode("rows").alias("given"),
    )

    def get_value_or_default(index: int, column: DeclaredColumn) -> Column:
        position = col("places")[index]
        return when(position > 0, get("given", position - 1)).otherwise(
            _parse_sql_literal(lit(column.default))
        )

    raw_values = {
        column: get_value_or_default(index, column)
        for index, column in enumerate(columns)
    }
    reject_reason = coalesce(
        col(REJECT_REASON_COLUMN),
        when(
            size(array_remove("places", 0)) < col("width"), "unknown or repeated column"
        ),
        when(size("given") != col("width"), "wrong number of values"),
        *(column.fault(value) for column, value in raw_values.items()),
    )
    row = struct(
        *(
            column.typed(value).alias(column.name)
            for column, value in raw_values.items()
        )
    )
    return exploded.select(
        "file", "place", reject_reason.alias(REJECT_REASON_COLUMN), row.alias("row")
    )


def _parse_sql_literal(literal: Column) -> Column:
    quote_pos = instr(literal, "'")
    unescaped = replace(
        substr(literal, quote_pos + 1, length(literal) - quote_pos - 1),
        lit("''"),
        lit("'"),
    )
    return when(literal.endswith("'"), unescaped).when(
        upper(literal) != "NULL", literal
    )


def _parse_copy_field(field: Column) -> Column:
    def unescape(segment: Column) -> Column:
        replacements = (
            (lit(f"\\{letter}"), lit(character))
            for letter, character in _ESCAPES.items()
        )
        return replace(
            functools.reduce(
                lambda acc, pair: replace(acc, *pair), replacements, segment
            ),
            lit("\\"),
        )

    # Split on escaped backslashes first, so every remaining backslash starts an escape sequence.
    unescaped = array_join(transform(split(field, r"\\\\"), unescape), "\\")
    return when(~field.contains("\\"), field).when(field != "\\N", unescaped)
