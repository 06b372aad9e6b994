"""Map relational database column types to Spark types."""

from __future__ import annotations

import re

from pyspark.sql import Column

# Spark types and their aliases in common SQL dialects.
_TYPE_ALIASES = {
    "smallint": ("TINYINT", "SMALLINT"),
    "int": ("INT", "INTEGER", "SERIAL"),
    "bigint": ("BIGINT", "INT64", "BIGSERIAL"),
    "decimal(38,9)": ("NUMERIC", "DECIMAL"),
    "decimal(19,4)": ("MONEY",),
    "double": ("REAL", "FLOAT", "FLOAT64", "DOUBLE", "DOUBLE PRECISION", "NUMBER"),
    "string": (
        "STRING",
        "TEXT",
        "CHAR",
        "CHARACTER",
        "VARCHAR",
        "NVARCHAR",
        "CHARACTER VARYING",
        "UUID",
        "TSVECTOR",
    ),
    "boolean": ("BOOLEAN", "BOOL", "BIT"),
    "date": ("DATE",),
    "timestamp_ntz": ("TIMESTAMP", "DATETIME", "TIMESTAMP WITHOUT TIME ZONE"),
    "timestamp": ("TIMESTAMPTZ", "TIMESTAMP WITH TIME ZONE"),
    "interval hour to second": ("TIME",),
    "binary": ("BYTEA", "BLOB", "BYTES"),
}
_SPARK_TYPES = {
    alias: spark_name
    for spark_name, aliases in _TYPE_ALIASES.items()
    for alias in aliases
}


def to_spark_type(type_name: str) -> str:
    """The Spark type for a name such as ``NVARCHAR(50)``, ``numeric(4,2)`` or ``text[]``.

    A text length is dropped, since it is a rule to check. A time of day is the time since midnight.
    """
    name = " ".join(type_name.upper().split())
    if name.endswith("[]"):
        return f"array<{to_spark_type(name.removesuffix('[]'))}>"
    if decimal_match := re.fullmatch(
        r"(?:NUMERIC|DECIMAL) ?\( ?(\d+) ?(?:, ?(\d+) ?)?\)", name
    ):
        return f"decimal({decimal_match[1]},{decimal_match[2] or 0})"
    name = re.sub(r" ?\(.*?\)", "", name)
    if name not in _SPARK_TYPES:
        raise ValueError(f"Unknown column type {type_name!r}")
    return _SPARK_TYPES[name]


def is_known_type(type_name: str) -> bool:
    try:
        to_spark_type(type_name)
    except ValueError:
        return False
    return True


def cast_as(value: Column, type_name: str) -> Column:
    """Cast to a SQL type supported by ``to_spark_type``, returning null if the cast fails."""
    return value.try_cast(to_spark_type(type_name))
