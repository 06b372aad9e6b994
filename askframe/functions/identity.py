"""Canonical strings and hashes for values of any type, including types Spark cannot group or hash natively."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, collate, to_json, when, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value so that same-typed values share a string if and only if they are equal. Null stays null."""
    if isinstance(data_type, StringType):
        return collate(value, "UTF8_BINARY")
    if isinstance(data_type, (BooleanType, IntegralType, DecimalType, DateType)):
        return value.cast("string")
    if isinstance(data_type, FractionalType):
        return when(value == 0, "0").otherwise(value.cast("string"))
    return when(value.isNotNull(), to_json(array(value), _LOSSLESS_JSON_OPTIONS))


def row_hash(row: Column) -> Column:
    """Return a 64-bit hash of a struct. Unlike the built-in hash, it supports maps and accounts for null positions."""
    return xxhash64(to_json(row, _LOSSLESS_JSON_OPTIONS))
