"""Copy related tables from a source to a target and verify the copies."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from askframe.session import SPARK_ERRORS, describe_error, map_concurrently
from askframe.sources.locations import DataFolder, TableSource, TableTarget
from askframe.sources.tables import literal_table
from askframe.sources.warehouse import Warehouse

SALES_TABLES = ("region", "nation", "customer", "orders", "lineitem")

log = logging.getLogger(__name__)


@dataclass
class _TableCopyResult:
    table_name: str
    copy_order: int
    outcome: str = "skipped"
    source_rows: int | None = None
    copied_rows: int = 0
    distinct_keys: int = 0
    null_cells: int = 0
    error: str | None = None

    SCHEMA = """
        table_name string, copy_order int, outcome string, source_rows bigint, copied_rows bigint,
        distinct_keys bigint, null_cells bigint, error string"""

    def fail(self, error: str) -> None:
        self.outcome, self.error = "failed", error
        log.error("Could not copy %s: %s", self.table_name, error)


def copy_tables(
    source: TableSource, target: TableTarget, tables: Sequence[str]
) -> DataFrame:
    """Copy tables in the given order (parents first) between data folders, warehouses or databases.

    Returns one row per table with an ``outcome`` of 'copied', 'skipped' (empty source) or 'failed' (see ``error``).
    A failure doesn't stop the remaining tables. Each copy is read back to count its rows, distinct first-column values
    and nulls, and is marked as failed if its row count differs from the source.
    """
    results = [_TableCopyResult(table, order) for order, table in enumerate(tables, 1)]
    table_dfs: dict[str, DataFrame] = {}

    def read_source(result: _TableCopyResult) -> None:
        table_dfs[result.table_name] = source.read(result.table_name)
        result.source_rows = table_dfs[result.table_name].count()

    def copy_table(result: _TableCopyResult) -> None:
        table_dfs[result.table_name] = target.replace(
            result.table_name, table_dfs[result.table_name]
        )
        result.outcome = "copied"

    def verify_copy(result: _TableCopyResult) -> None:
        result.copied_rows, result.distinct_keys, result.null_cells = (
            _compute_table_metrics(table_dfs[result.table_name])
        )
        if result.copied_rows != result.source_rows:
            result.fail(
                f"The copy has {result.copied_rows} rows, and the source {result.source_rows}"
            )

    def try_step(step, result: _TableCopyResult) -> None:
        try:
            step(result)
        except (*SPARK_ERRORS, KeyError) as error:
            result.fail(describe_error(error))

    map_concurrently(
        source.spark, lambda result: try_step(read_source, result), results
    )
    for result in results:
        if result.source_rows:
            try_step(copy_table, result)
    map_concurrently(
        source.spark,
        lambda result: try_step(verify_copy, result),
        [r for r in results if r.outcome == "copied"],
    )
    return literal_table(source.spark, map(astuple, results), _TableCopyResult.SCHEMA)


def copy_database_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[str] = SALES_TABLES,
) -> DataFrame:
    """Copy related tables from a data folder to a warehouse, parents first, and verify each. Errors are logged."""
    return copy_tables(
        DataFolder(spark, data_dir), Warehouse(spark, target), tables
    ).drop("error")


def _compute_table_metrics(df: DataFrame) -> tuple[int, int, int]:
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    nulls_per_row = sum(isnull(name).cast("int") for name in renamed.columns)
    per_key = renamed.groupBy("_0").agg(
        count("*").alias("rows"), F.sum(nulls_per_row).alias("nulls")
    )
    row_count, key_count, null_count = per_key.agg(
        F.sum("rows"), count("_0"), F.sum("nulls")
    ).first()
    return row_count or 0, key_count, null_count or 0
