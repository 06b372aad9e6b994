"""Strictly typed access to parsed JSON (Spark's VARIANT).

``from_json`` coerces the number 7 to the string '7' and cannot distinguish a missing key from an explicit null. This
module returns null on a JSON type mismatch and treats missing and null as distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from askframe.functions.dates import parse_clock_time, parse_date, parse_instant

_TEXT_PARSERS = {
    DateType: parse_date,
    TimestampType: parse_instant,
    TimestampNTZType: parse_clock_time,
}
_VARIANT_TYPES = {
    StringType: "STRING",
    BooleanType: "BOOLEAN",
    IntegerType: "BIGINT",
    LongType: "BIGINT",
}


class Json:
    """An accessor for a JSON path in a VARIANT column, e.g. ``Json(body)["dimensions.weight_g"].typed("int")``.

    Indexing only extends the path. Extracting at each level would make Spark copy the entire subtree.
    """

    def __init__(self, variant: Column | str, path: str = "$"):
        self._variant = variant
        self._path = path

    def __getitem__(self, subpath: str) -> Json:
        return Json(self._variant, f"{self._path}.{subpath}")

    def value(self) -> Column:
        """Return the value as a VARIANT, or SQL null if a path segment is missing or its parent is not an object."""
        is_root_column = self._path == "$" and isinstance(self._variant, Column)
        return self._variant if is_root_column else self._as("variant")

    def is_defined(self) -> Column:
        """Check whether the path exists, even if its value is JSON null."""
        return self.value().isNotNull()

    def is_given(self) -> Column:
        """Check whether the path exists and its value is not JSON null."""
        return coalesce(schema_of_variant(self.value()) != "VOID", lit(False))

    def is_object(self) -> Column:
        # Only objects can be cast to a struct, and requesting a single dummy field avoids copying data.
        return self._as("struct<_: variant>").isNotNull()

    def elements(self) -> Column:
        """Return the array elements as VARIANTs, or null if the value is not an array."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return the object members as a map of VARIANTs, or null if the value is not an object."""
        return self._as("map<string, variant>")

    def kind(self) -> Column:
        """Return 'object', 'array', 'string', 'boolean', 'null' or 'number', or SQL null if the path is missing."""
        variant_type = schema_of_variant(self.value())
        return (
            when(variant_type.startswith("OBJECT"), "object")
            .when(variant_type.startswith("ARRAY"), "array")
            .when(variant_type == "STRING", "string")
            .when(variant_type == "BOOLEAN", "boolean")
            .when(variant_type == "VOID", "null")
            .when(variant_type.isNotNull(), "number")
        )

    def typed(self, data_type: DataType | str) -> Column:
        """Recursively convert the value to ``data_type``, returning null wherever the JSON type does not match.

        Integers must have no fraction or exponent. Dates and timestamps must be ISO 8601 strings. Structs are never
        null: a non-object value yields a struct whose fields are all null.
        """
        if isinstance(data_type, str):
            data_type = DataType.fromDDL(data_type)
        if isinstance(data_type, StructType):
            return struct(*self.fields(data_type))
        if isinstance(data_type, ArrayType):
            return transform(
                self.elements(),
                lambda element: Json(element).typed(data_type.elementType),
            )
        if type(data_type) in _TEXT_PARSERS:
            return _TEXT_PARSERS[type(data_type)](self._as("string"))
        if type(data_type) in _VARIANT_TYPES:
            type_matches = (
                schema_of_variant(self.value()) == _VARIANT_TYPES[type(data_type)]
            )
        elif isinstance(data_type, FractionalType):
            type_matches = ~schema_of_variant(self.value()).isin("STRING", "BOOLEAN")
        else:
            raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")
        return when(type_matches, self._as(data_type.simpleString()))

    def typed_or_default(self, data_type: DataType | str, default: object) -> Column:
        """Like ``typed``, but use ``default`` for a missing value. Explicit nulls are preserved, as in SQL inserts."""
        return coalesce(
            self.typed(data_type),
            when(~self.is_defined(), lit(default).cast(data_type)),
        )

    def fields(self, schema: StructType | str) -> list[Column]:
        """Return one aliased, ``typed`` column per field in ``schema``."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return [
            self[field.name].typed(field.dataType).alias(field.name)
            for field in struct_type
        ]

    def _as(self, type_name: str) -> Column:
        return try_variant_get(self._variant, self._path, type_name)
