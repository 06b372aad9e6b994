"""Read incoming files as a stream and apply each micro-batch to a warehouse."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askframe.operators.frames import union_all
from askframe.session import rebind_to_session, count_task_slots
from askframe.sources.schemas import TABLE_SCHEMAS
from askframe.sources.tables import literal_table, table_path
from askframe.sources.warehouse import Draft, Warehouse

BATCH_BYTES_PER_SLOT = 512 << 20

# Keep state on disk in RocksDB and checkpoint only the changelog, so per-batch cost doesn't grow with total state size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Batch size, trigger and retention settings for a file stream.

    If ``files_per_batch`` is unset, batches are sized to the cluster's task slots. If no ``interval`` (e.g. '1 minute')
    is set, the job processes the available files and stops; rerun it to pick up new ones. Files written and superseded
    by the same run are deleted once none of the latest ``keep_versions`` versions references them.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    keep_versions: int = 10


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, options: TriggerOptions
) -> DataFrame:
    """Stream a table's existing and future files using its declared schema."""
    if options.files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", options.files_per_batch)
    else:
        reader = spark.readStream.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_SLOT * count_task_slots(spark)
        )
    # The file source rejects a single-file path but accepts a glob, so build one that matches a file or a folder.
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(data_dir, table))
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    # By default, Spark ignores files more than a week older than the newest one.
    return (
        reader.option("maxFileAge", "36500d")
        .schema(TABLE_SCHEMAS[table])
        .parquet(glob_pattern)
    )


def with_dedup_key(stream: DataFrame, key: Column | str) -> DataFrame:
    """Pack each record into a ``row`` struct alongside its deduplication ``key``."""
    return stream.select(key, struct("*")).toDF("key", "row")


def with_running_counts(keyed_stream: DataFrame, *aggregates: Column) -> DataFrame:
    """Union a ``with_dedup_key`` stream with one state row per key in the batch, holding its running count (``so_far``).

    The state row also holds ``aggregates`` over all records seen for the key. A record with a null ``row`` only triggers
    a state lookup. Unlike ``dropDuplicates``, counting partially aggregates hot keys before the shuffle.
    """
    counts = keyed_stream.groupBy("key").agg(count("row").alias("so_far"), *aggregates)
    return union_all(
        [keyed_stream.select("key", "row").filter(isnotnull("row")), counts]
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Return one row per key not seen in earlier batches. Expects a batch from ``with_running_counts``."""
    is_new = (count("row") > 0) & (count("row") == F.max("so_far"))
    deduplicated = batch.groupBy("key").agg(
        first("row", ignorenulls=True).alias("row"), is_new.alias("is_new")
    )
    return deduplicated.filter("is_new").select("row.*")


def apply_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    options: TriggerOptions,
) -> None:
    """Publish one warehouse version per micro-batch, checkpointing under ``name`` in the warehouse folder.

    Each version records its batch ID, which makes batch replays idempotent. If no data has ever arrived, a single
    empty batch is applied to create the tables.
    """
    progress_key = f"last_batch_of_{name}"
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"

    def publish_batch(batch: DataFrame, batch_marker: dict | None) -> None:
        with warehouse.publish() as draft:
            process_batch(draft, batch)
            draft.notes[progress_key] = batch_marker
        warehouse.remove_superseded(options.keep_versions)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch_marker = {
            "stream": batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            "batch": batch_id,
        }
        last_committed = warehouse.version().notes.get(progress_key)
        if last_committed == batch_marker:
            # The batch is already committed, but Spark must still evaluate it to update the state store.
            batch.write.format("noop").mode("append").save()
        elif last_committed in (None, {**batch_marker, "batch": batch_id - 1}):
            # Rebind because adaptive query execution is disabled in the stream's own session.
            publish_batch(rebind_to_session(batch, warehouse.spark), batch_marker)
        else:
            raise RuntimeError(
                f"The tables were filled up to {last_committed}, which {checkpoint_dir} does not continue"
            )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    _start_query(warehouse.spark, writer.trigger(**trigger)).awaitTermination()
    if progress_key not in warehouse.version().notes:
        publish_batch(
            literal_table(warehouse.spark, [], stream.schema.toNullable().toDDL()), None
        )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with defaults for unset state store configs, then unset them, as the query copies them at startup."""
    defaults = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in defaults.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name in defaults:
            spark.conf.unset(name)
