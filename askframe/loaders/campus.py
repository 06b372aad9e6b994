"""Consolidate all department files into the university database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
)

from askframe.functions.numbers import zero_if_null
from askframe.operators.documents import UNREADABLE_BODY
from askframe.operators.frames import union_all, union_labelled
from askframe.plans.campus.model import (
    LINEAGE_COLUMNS,
    TABLES,
    validate_in_dependency_order,
    parse_campus_files,
    entries,
    refused,
)
from askframe.sources.tables import read_table
from askframe.sources.warehouse import (
    REJECT_REASON_COLUMN,
    Warehouse,
    rejects_table_name,
)


def load_campus_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the university tables with primary key, value and foreign key checks, and return outcome counts per table.

    Each record is either 'loaded' or rejected with the first applicable reason: 'null_key', 'bad_value', 'orphan' or
    'duplicate'. Rejected records and malformed files go to ``campus_rejected``. If the stored counts don't reconcile
    with the record counts in the source files, the load fails and publishes nothing.
    """
    files = parse_campus_files(read_table(spark, data_dir, "json_bundles"), TABLES)
    with Warehouse(spark, target).publish() as draft:
        loaded_tables = validate_in_dependency_order(files, TABLES, draft.replace)
        rejects = draft.replace(
            rejects_table_name("campus"), _get_rejected_records(files, loaded_tables)
        )
        loaded_outcomes = union_labelled(
            {
                name: df.select(lit("loaded").alias("outcome"))
                for name, df in loaded_tables.items()
            }
        )
        rejected_outcomes = rejects.filter(isnotnull("table_name")).select(
            "table_name", col(REJECT_REASON_COLUMN).alias("outcome")
        )
        outcome_counts = (
            loaded_outcomes.unionByName(rejected_outcomes)
            .groupBy("table_name", "outcome")
            .agg(count("*").alias("entries"))
        )
        report = draft.replace("campus_load_report", outcome_counts)
        _verify_record_counts(report, files)
    return report


def _get_rejected_records(
    files: DataFrame, loaded_tables: dict[str, DataFrame]
) -> DataFrame:
    def serialize_records(df: DataFrame) -> DataFrame:
        data_columns = df.drop(*LINEAGE_COLUMNS, REJECT_REASON_COLUMN).columns
        return df.select(
            *LINEAGE_COLUMNS,
            REJECT_REASON_COLUMN,
            to_json(struct(*data_columns)).alias("content"),
        )

    malformed_files = files.filter(isnotnull(UNREADABLE_BODY)).select(
        "file_id",
        lit("unreadable file").alias(REJECT_REASON_COLUMN),
        col(UNREADABLE_BODY).alias("content"),
    )
    rejected_records = union_labelled(
        {
            name: serialize_records(refused(entries(files, name), name, loaded_tables))
            for name in TABLES
        }
    )
    return union_all([rejected_records, malformed_files]).hint("rebalance")


def _verify_record_counts(report: DataFrame, files: DataFrame) -> None:
    source_counts = (
        files.agg(
            *(zero_if_null(F.sum(array_size(name))).alias(name) for name in TABLES)
        )
        .first()
        .asDict()
    )
    stored_counts = dict.fromkeys(TABLES, 0)
    for row in report.collect():
        stored_counts[row.table_name] += row.entries
    if stored_counts != source_counts:
        raise RuntimeError(
            f"The files hold {source_counts} entries, but {stored_counts} were loaded or rejected"
        )
