"""Import CSV files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askframe.sources.text_files import RAW_TEXT, read_csv
from askframe.sources.warehouse import Warehouse


def import_csv_files(
    spark: SparkSession,
    source: str,
    schema: str,
    table: str,
    target: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Overwrite ``table`` with the records from the CSV files in ``source``, and return the loaded table.

    Quotes, backslashes, line breaks and leading or trailing spaces are preserved, and nulls stay distinct from empty
    strings. If a field cannot be cast to its type, the whole record is rejected and stored with its raw text.
    """
    with Warehouse(spark, target).publish() as draft:
        return draft.replace_checked(
            table, read_csv(spark, source, schema, line_end), evidence=[RAW_TEXT]
        )
