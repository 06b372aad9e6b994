"""Store intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from askframe.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


@functools.cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).create_until_exit("askframe")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that is cleaned up when the application exits."""
    return f"{_session_folder(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_path(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory that is cleaned up when the ``with`` block exits."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary("askframe") as temp_dir:
        yield f"{temp_dir}/files"


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back.

    This truncates lineage and gives the planner accurate size statistics. A join therefore broadcasts the snapshot
    only when it is small, and otherwise uses a shuffle in which Spark can split skewed partitions.
    """
    return _materialize(df, scratch_path(df.sparkSession, "snapshot"))


def counted_snapshot(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Return a ``snapshot`` and the count of all rows, or of those matching ``condition``, observed during the write."""
    observation = Observation()
    snapshot_df = snapshot(
        df.observe(
            observation,
            (count("*") if condition is None else count_if(condition)).alias("rows"),
        )
    )
    return snapshot_df, observation.get["rows"]


@contextmanager
def brief_snapshot(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a ``snapshot`` that is deleted when the ``with`` block exits, for repeated use in long-running streams."""
    with brief_path(df.sparkSession) as path:
        yield _materialize(df, path)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
