"""Tables that are hash-bucketed by key and registered in the session catalog.

Spark reads one bucket per task, so tables with the same bucket count and key types can be joined and grouped by
their keys without a shuffle. The trade-off is that a single task reads all rows for a key value, so avoid
bucketing by a skewed key.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from askframe.operators.frames import quoted
from askframe.session import map_concurrently
from askframe.sources.warehouse import Warehouse

_METADATA_KEY = "distributed_tables"
_OWNERSHIP_MARKER = "Distributed by askframe"

# All threads in an application share the catalog, which cannot replace an entry atomically.
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class _BucketedTable:
    folder: str
    columns: str
    key: list[str]
    pieces: int
    row_count: int


def write_bucketed_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    num_buckets: int,
) -> dict[str, DataFrame]:
    """Replace and return the given tables, each hashed into ``num_buckets`` buckets and sorted by its ``keys``.

    Data is written to new directories and row counts are validated before the catalog is updated, so a failed load
    leaves the existing tables unchanged. Directories from earlier loads are retained for readers still using them.
    """
    spark = warehouse.spark
    key_types = {
        tuple(df.schema[column].dataType for column in keys[name])
        for name, df in tables.items()
    }
    if num_buckets < 1 or len(key_types) != 1 or () in key_types:
        raise ValueError(
            "Tables that are distributed alike need at least one piece, and keys of the same types"
        )
    with _CATALOG_LOCK:
        for name in tables:
            _check_table_ownership(spark, name)
    specs = map_concurrently(
        spark,
        lambda name: _write(tables[name], keys[name], num_buckets, warehouse.root),
        tables,
    )
    with warehouse.publish() as draft:
        draft.notes.setdefault(_METADATA_KEY, {}).update(
            zip(tables, map(asdict, specs))
        )
    return {
        name: _register_table(warehouse, name, table)
        for name, table in zip(tables, specs)
    }


def register_bucketed_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register a warehouse's bucketed tables in this application's catalog so they can be read by name."""
    metadata = warehouse.version().notes.get(_METADATA_KEY, {})
    return {
        name: _register_table(warehouse, name, _BucketedTable(**table))
        for name, table in metadata.items()
    }


def _write(
    df: DataFrame, key: Sequence[str], num_buckets: int, root: str
) -> _BucketedTable:
    spark = df.sparkSession
    name = f"distributed_{uuid.uuid4().hex}"
    # Rebalancing by bucket ID produces few files per bucket while still letting many tasks write a large bucket.
    bucket_id = pmod(F.hash(*map(quoted, key)), lit(num_buckets))
    rebalanced = df.withColumn(name, bucket_id).hint("rebalance", name).drop(name)
    rebalanced.write.bucketBy(num_buckets, *key).sortBy(*key).saveAsTable(
        name, "parquet", path=f"{root}/{name}"
    )
    written_count = spark.table(name).count()
    source_count = df.count()
    spark.sql(f"DROP TABLE {name}")
    if written_count != source_count:
        raise RuntimeError(
            f"{written_count} rows were stored, but {source_count} were given"
        )
    return _BucketedTable(
        name, df.schema.toNullable().toDDL(), list(key), num_buckets, written_count
    )


def _register_table(
    warehouse: Warehouse, name: str, table: _BucketedTable
) -> DataFrame:
    spark = warehouse.spark
    key = ", ".join(map(quoted, table.key))
    location = f"{warehouse.root}/{table.folder}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    with _CATALOG_LOCK:
        _check_table_ownership(spark, name)
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        spark.sql(
            f"CREATE TABLE {quoted(name)} ({table.columns}) USING parquet COMMENT '{_OWNERSHIP_MARKER}' "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {table.pieces} BUCKETS LOCATION '{location}'"
        )
        return spark.table(quoted(name))


def _check_table_ownership(spark: SparkSession, name: str) -> None:
    """Only an entry made here may be dropped. It is external, so its files stay; those of another table might not."""
    if (
        spark.catalog.tableExists(quoted(name))
        and spark.catalog.getTable(quoted(name)).description != _OWNERSHIP_MARKER
    ):
        raise ValueError(f"The name {name} belongs to another table or view")
