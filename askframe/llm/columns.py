"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from askframe.operators.frames import quoted

ROW_COLUMN = "row"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Off-heap JVM buffers and Python buffers both grow to a multiple of the largest batch and never shrink.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4MB")


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*map(quoted, df.columns)).alias(ROW_COLUMN)


def unpack_row(df: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the struct from ``pack_row`` and append ``new_cols``, replacing columns of the same name."""
    retained_cols = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in new_cols
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in retained_cols),
        *(new_cols[name].alias(name) for name in new_cols),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing columns of the same name."""
    packed_df = df.select(pack_row(df), struct.alias("added"))
    return unpack_row(
        packed_df,
        {name: col("added")[name] for name in packed_df.schema["added"].dataType.names},
    )
