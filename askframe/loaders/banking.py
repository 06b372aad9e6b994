"""Reload the banking tables, staging them as the newline-delimited JSON that bulk-load interfaces expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from askframe.functions.numbers import money, sum_or_zero
from askframe.operators.constraints import null_columns_message
from askframe.session import map_concurrently
from askframe.sources.scratch import brief_path
from askframe.sources.tables import literal_table, read_table
from askframe.sources.text_files import RAW_TEXT, read_json_lines, write_json_lines
from askframe.sources.warehouse import (
    REJECT_REASON_COLUMN,
    Draft,
    Warehouse,
    rejects_table_name,
)

# Maps each table to the amount column that is summed for its control total.
CONTROL_COLUMNS = {
    "bank_accounts": "current_balance",
    "bank_transactions": "amount",
    "fraud_alerts": None,
}

OPTIONAL_COLUMNS = (
    "currency",
    "credit_limit",
    "interest_rate",
    "merchant_name",
    "merchant_category",
    "reference_id",
    "description",
    "notes",
)

_RECONCILIATION_SCHEMA = """
    table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, rows_loaded bigint,
    control_total decimal(38,2)"""


def load_bank_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and reload accounts, transactions and alerts, and return a reconciliation report.

    Rows missing required values are rejected. If a staged row is neither loaded nor rejected, the load fails and
    publishes nothing.
    """
    sources = {name: read_table(spark, data_dir, name) for name in CONTROL_COLUMNS}
    with Warehouse(spark, target).publish() as draft:
        report_rows = map_concurrently(
            spark, lambda name: _reload_table(draft, name, sources[name]), sources
        )
        return draft.replace(
            "bank_load_report",
            literal_table(spark, report_rows, _RECONCILIATION_SCHEMA),
        )


def _reload_table(draft: Draft, table: str, source: DataFrame) -> tuple:
    write_metrics = Observation()
    reject_reason = coalesce(
        REJECT_REASON_COLUMN,
        null_columns_message(
            [name for name in source.columns if name not in OPTIONAL_COLUMNS]
        ),
    )
    with brief_path(draft.spark) as staging_path:
        write_json_lines(
            source.distinct().observe(write_metrics, count("*").alias("rows")),
            staging_path,
        )
        staged = read_json_lines(draft.spark, staging_path, source.schema)
        loaded = draft.replace_checked(
            table,
            staged.withColumn(REJECT_REASON_COLUMN, reject_reason),
            evidence=[RAW_TEXT],
        )

    rows_read = source.count()
    rows_staged = write_metrics.get["rows"]
    control_expr = (
        sum_or_zero(CONTROL_COLUMNS[table])
        if CONTROL_COLUMNS[table]
        else money(lit(None))
    )
    rows_loaded, control_total = loaded.agg(count("*"), control_expr).first()
    rows_rejected = draft.read(rejects_table_name(table)).count()
    if rows_loaded + rows_rejected != rows_staged:
        raise RuntimeError(
            f"{table}: staged {rows_staged} rows, but loaded {rows_loaded} and rejected {rows_rejected}"
        )
    return (
        table,
        rows_read,
        rows_read - rows_staged,
        rows_rejected,
        rows_loaded,
        control_total,
    )
