"""Parse table, column and type definitions from a SQL dump, and cast values to the declared types."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from askframe.functions.sql_types import to_spark_type

# These patterns must work in both the Python and Spark regex engines.
IDENTIFIER_QUOTES = '"`[]'
IDENTIFIER_PATTERN = r'(?:"[^"]*+"|`[^`]*+`|\[[^\]]*+\]|[^\s"`\[(),.;]++)'
QUALIFIED_NAME_PATTERN = (
    rf"(?:{IDENTIFIER_PATTERN}\s*+\.\s*+)*+({IDENTIFIER_PATTERN})\s*+"
)
TEXT = r"(?:N\s*+)?(?:'[^']*+')++"
LITERAL_PATTERN = rf"(?i:{TEXT}|NULL|TRUE|FALSE|[-+]?[\d.]++(?:E[-+]?\d++)?)"
CREATE_TABLE = (
    rf"(?i)\ACREATE\s++TABLE\s++(?:IF\s++NOT\s++EXISTS\s++)?{QUALIFIED_NAME_PATTERN}\("
)
CREATE_TYPE = rf"(?i)\ACREATE\s++(?:TYPE|DOMAIN)\s++{QUALIFIED_NAME_PATTERN}AS\s++"

# Match the start of a table constraint or index. Requiring a column list tells an index from a column named "key".
_INDEX_PATTERN = rf"(?:UNIQUE|FULLTEXT|SPATIAL|KEY|INDEX)\b\s*+(?:(?:KEY|INDEX)\b\s*+)?(?:{IDENTIFIER_PATTERN}\s*+)?(?:USING\s++\w++\s*+)?"
_TABLE_CONSTRAINT_PATTERN = rf"(?i)CONSTRAINT\s|(?:PRIMARY|FOREIGN)\s++KEY\b|CHECK\s*+\(|{_INDEX_PATTERN}\(\s*+(?!\d|MAX\s*+\))"

# Keywords that mark the end of the type in a column definition.
_COLUMN_CONSTRAINT_PATTERN = r"(?i)\b(?:NOT|NULL|DEFAULT|PRIMARY|REFERENCES|UNIQUE|CHECK|CONSTRAINT|COLLATE|COMMENT|AUTO\w+)\b"

_ARRAY_ELEMENT_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^{}",]++)'


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    type_name: str
    is_required: bool
    default: str

    def typed(self, raw_value: Column) -> Column:
        """Cast a string to this column's type, returning null if the cast fails.

        Arrays use the ``{a,"b c"}`` syntax, and binary values may be hex-encoded with a ``\\x`` prefix.
        """
        spark_type = to_spark_type(self.type_name)
        if spark_type == "binary":
            return when(
                raw_value.startswith("\\x"), unhex(substr(raw_value, lit(3)))
            ).otherwise(raw_value.cast(spark_type))
        if not spark_type.startswith("array"):
            return raw_value.try_cast(spark_type)
        elements = transform(
            regexp_extract_all(raw_value, lit(_ARRAY_ELEMENT_PATTERN), 0),
            _parse_array_element,
        )
        all_castable = size(array_compact(elements.try_cast(spark_type))) == size(
            array_compact(elements)
        )
        return when(
            raw_value.rlike(
                rf"\A\{{(?:{_ARRAY_ELEMENT_PATTERN}(?:,{_ARRAY_ELEMENT_PATTERN})*+)?\}}\z"
            )
            & all_castable,
            elements.try_cast(spark_type),
        )

    def fault(self, raw_value: Column) -> Column:
        """Return the reject reason for a string value, or null if it is valid for this column."""
        cast_error = when(
            raw_value.isNotNull() & self.typed(raw_value).isNull(),
            f"{self.name} is no {self.type_name}",
        )
        return when(
            raw_value.isNull() & lit(self.is_required), f"{self.name} must not be null"
        ).otherwise(cast_error)


def unquoted(name: Column) -> Column:
    return lower(btrim(name, lit(IDENTIFIER_QUOTES)))


def parse_declared_type(ddl: str) -> str:
    """Return the base type of a CREATE TYPE or CREATE DOMAIN. Enums map to TEXT; CHECK constraints are not enforced."""
    definition = ddl[re.match(CREATE_TYPE, ddl, re.ASCII).end() :]
    return (
        "TEXT"
        if re.match(r"(?i)ENUM\b", definition)
        else _resolve_type_name(definition, {})
    )


def parse_declared_columns(
    ddl: str, custom_types: Mapping[str, str]
) -> Iterator[DeclaredColumn]:
    """Yield the columns of a CREATE TABLE statement, raising ``ValueError`` if it is invalid or unsupported.

    ``custom_types`` maps the lowercase names of the dump's user-defined types to their base types.
    """
    items = _split_list_items(ddl[re.match(CREATE_TABLE, ddl, re.ASCII).end() :])
    matches = [
        re.fullmatch(rf"(?s)({IDENTIFIER_PATTERN})(.+)", item)
        for item in items
        if not re.match(_TABLE_CONSTRAINT_PATTERN, item)
    ]
    if (
        not matches
        or not all(matches)
        or len({match[1].strip(IDENTIFIER_QUOTES).lower() for match in matches})
        < len(matches)
    ):
        raise ValueError("the columns need different names, and types")
    for name, definition in (match.groups() for match in matches):
        is_required = bool(
            re.search(r"(?i)(?<!IS )\bNOT\s+NULL\b", re.sub(TEXT, "", definition))
        )
        default_match = re.search(rf"(?i)\bDEFAULT\s+({LITERAL_PATTERN})", definition)
        type_name = _resolve_type_name(definition, custom_types)
        yield DeclaredColumn(
            name.strip(IDENTIFIER_QUOTES),
            type_name,
            is_required,
            default_match[1] if default_match else "NULL",
        )


def _resolve_type_name(definition: str, custom_types: Mapping[str, str]) -> str:
    name = re.split(_COLUMN_CONSTRAINT_PATTERN, definition)[0].strip()
    if (match := re.fullmatch(rf"{QUALIFIED_NAME_PATTERN}(\[\]|)", name)) and match[
        1
    ].strip(IDENTIFIER_QUOTES).lower() in custom_types:
        name = custom_types[match[1].strip(IDENTIFIER_QUOTES).lower()] + match[2]
    if to_spark_type(name).startswith("array<array"):
        raise ValueError(f"Unknown column type {name!r}")
    return name


def _split_list_items(sql: str) -> Iterator[str]:
    """Split on top-level commas, stopping at the list's closing parenthesis."""
    depth, start = 0, 0
    for token in re.finditer(rf"{TEXT}|[(),]", sql):
        depth += (token[0] == "(") - (token[0] == ")")
        if depth < 0 or (depth == 0 and token[0] == ","):
            yield sql[start : token.start()].strip()
            start = token.end()
        if depth < 0:
            return
    raise ValueError("the list of columns is never closed")


def _parse_array_element(element: Column) -> Column:
    unescaped = regexp_replace(element, r'(?s)\A"|"\z|\\(.)', "$1")
    return when(element.startswith('"'), unescaped).when(
        upper(trim(element)) != "NULL", trim(element)
    )
