"""File layout, upserts and compaction for partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    equal_null,
    left,
    lit,
    lower,
    md5,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from askframe.sources.warehouse import Draft, Warehouse, get_latest_rows

# Appends of this size or larger do not benefit from compaction.
COMPACTED_WRITE_BYTES = 16 << 30
_MAX_FOLDER_NAME_LENGTH = 60


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash ``key`` to a deterministic bucket ID in ``[0, num_buckets)``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def folder_name(value: Column | str) -> Column:
    """Return a directory name for ``value`` that is safe and unique on any file system, even a case-insensitive one.

    A value that is already a short, lowercase slug is unchanged. Others are slugified and suffixed with their MD5 hash.
    """
    slug = left(
        regexp_replace(lower(value), "[^a-z0-9]+", "-"), lit(_MAX_FOLDER_NAME_LENGTH)
    )
    return when(equal_null(slug, value), slug).otherwise(
        concat(slug, lit("_"), md5(value))
    )


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance ``df`` to write few files per partition while still splitting large partitions across tasks.

    ``sort_by`` sorts the rows within each file so that lookups can skip row groups.
    """
    rebalanced = df.hint("rebalance", *partition_by)
    return (
        rebalanced.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced
    )


def upsert(
    draft: Draft,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    sequence: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Upsert ``changes`` over rows with the same key and a lower ``sequence``, creating the table if needed.

    Only changes are written; reads return the latest row per key. The key must determine the ``partition_by`` values.
    """
    key_spec = {"key": [*partition_by, *key], "sequence": sequence}
    write = draft.append
    if table in draft and draft.keying(table) != key_spec:
        write = draft.replace
        changes = changes.union(draft.read(table).select(*changes.columns))
    write(
        table,
        repartition_for_write(get_latest_rows(changes, **key_spec), partition_by, key),
        partition_by,
    )
    draft.set_keying(table, **key_spec)
    merge_small_writes(draft, table)


def merge_small_writes(draft: Draft, table: str) -> None:
    """Compact a table's latest writes once their total size is large enough relative to the preceding write.

    Write sizes then decrease geometrically from oldest to newest, so both the write count and write amplification
    grow logarithmically with table size. Keyed tables are compacted sooner to remove superseded rows.
    """
    sizes = draft.write_sizes(table)
    is_keyed = bool(draft.keying(table))
    for start_index, size in enumerate(sizes[:-1]):
        meets_size_ratio = sum(sizes[start_index + 1 :]) >= size * (
            1 if is_keyed else 3
        )
        if meets_size_ratio and (
            is_keyed or max(sizes[start_index:]) < COMPACTED_WRITE_BYTES
        ):
            _merge_writes_from(draft, table, start_index)
            break


def compact(warehouse: Warehouse, table: str) -> DataFrame:
    """Compact an entire table into a few large files without changing its rows."""
    with warehouse.publish() as draft:
        _merge_writes_from(draft, table, 0)
    return draft.read(table)


def _merge_writes_from(draft: Draft, table: str, start_index: int) -> None:
    partition_by = draft.partitioning(table)
    key = draft.keying(table).get("key", [])
    draft.merge_writes(
        table,
        start_index,
        lambda df: repartition_for_write(df, partition_by, key[len(partition_by) :]),
    )
