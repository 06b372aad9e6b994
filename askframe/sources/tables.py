"""Read input tables from a data directory containing one ``<name>.parquet`` file or folder per table.

The data directory may also be a ``Warehouse`` root, in which case published tables take precedence. This lets one
job read another job's output.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from askframe.sources.files import Folder
from askframe.sources.schemas import TABLE_SCHEMAS
from askframe.sources.warehouse import Warehouse

SUFFIX = ".parquet"

MAX_LOOKUP_BYTES = 4 << 20
_MAX_FILES_MEASURED = 32


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}{SUFFIX}"


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the tables in a data directory."""
    parquet_tables = [
        name.removesuffix(SUFFIX)
        for name in Folder(spark, data_dir).names()
        if name.endswith(SUFFIX)
    ]
    return sorted({*parquet_tables, *Warehouse(spark, data_dir).version().table_names})


def discover_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return _read(spark, data_dir, name, None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    return _read(spark, data_dir, name, TABLE_SCHEMAS.get(name))


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table's input files are known to be small enough to broadcast."""
    return _file_bytes(table) <= MAX_LOOKUP_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's files are small. Otherwise the join shuffles and Spark handles any skew."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as settings or counts, without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: str | None
) -> DataFrame:
    latest_version = Warehouse(spark, data_dir).version()
    if name in latest_version:
        return latest_version.read(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def _file_bytes(table: DataFrame) -> float:
    """Return the total bytes of a table's input files, or infinity if there are none or too many to check cheaply."""
    files = table.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_MEASURED:
        return math.inf
    return sum(Folder(table.sparkSession, unquote(file)).size() for file in files)
