"""Sources and targets for copying tables. A ``Warehouse`` can also serve as either."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from askframe.sources.tables import discover_table


class TableSource(Protocol):
    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...


class TableTarget(Protocol):
    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""


@dataclass(frozen=True)
class DataFolder:
    """A directory with one ``<name>.parquet`` per table."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        return discover_table(self.spark, self.path, table)


@dataclass(frozen=True)
class Database:
    """A relational database accessed over JDBC. The JDBC driver must be on Spark's classpath.

    ``split_keys`` maps tables to an integer, date or timestamp partition column. These tables are read in parallel
    as ``connections`` ranges of that column; other tables use a single connection. ``options`` holds
    additional JDBC options, such as the user and password.
    """

    spark: SparkSession
    url: str = field(repr=False)
    split_keys: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    rows_per_trip: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: str) -> DataFrame:
        return self._reader().options(dbtable=table, **self._ranges(table)).load()

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, "append")

    def _reader(self):
        read_options = {
            "url": self.url,
            "fetchsize": self.rows_per_trip,
            **self.options,
        }
        return self.spark.read.format("jdbc").options(**read_options)

    def _ranges(self, table: str) -> dict:
        partition_col = self.split_keys.get(table)
        if partition_col is None:
            return {}
        bounds_query = f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}"
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": self.connections,
        }

    def _write(self, table: str, df: DataFrame, mode: str) -> DataFrame:
        write_options = {
            "batchsize": self.rows_per_trip,
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.format("jdbc").options(
            url=self.url, dbtable=table, **write_options
        ).save(mode=mode)
        return self.read(table)
