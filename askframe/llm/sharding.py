"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. A row maps to the first node at or after the hash of its key;
if that node's shard is full, probing continues clockwise. All rows in an arc share the same probe sequence, so the
allocation is computed from a bounded number of row counts: one for each block of an arc's rows. Assigning a row then
only requires its rank within its block. Row-level processing uses only DataFrame functions.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from askframe.llm.columns import unpack_row, pack_row
from askframe.operators.frames import compute_once
from askframe.sources.scratch import brief_snapshot, snapshot
from askframe.sources.tables import broadcast_if_small, literal_table

_MIN_BLOCK_ROWS = 256
_MAX_FULL_BLOCKS = 16_384
_ALLOCATION_SCHEMA = (
    "queue int, block int, first_rank long, last_rank long, shard int, first_slot long"
)


class HashRing:
    """A consistent hash ring of virtual nodes in clockwise order. A shard's nodes don't depend on the other shards."""

    def __init__(self, shards: int, virtual_nodes: int, seed: int):
        if shards < 1 or virtual_nodes < 1:
            raise ValueError("A ring needs at least one shard and one virtual node")
        nodes = sorted(
            (_hash_virtual_node(seed, shard, node), shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self.points, self.owners = zip(*nodes)

    def __len__(self) -> int:
        return len(self.points)

    def arc(self, position: Column) -> Column:
        """Binary search for the index of the first node at or after ``position``, wrapping around the ring."""
        points = _array_literal(self.points)
        strides = lit([1 << power for power in reversed(range(len(self).bit_length()))])

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(points, index + stride - 1) < position, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance) % len(self)


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    tiebreak: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Shard capacity is ``1 + slack`` times the mean row count, rounded up. Without slack, shard sizes differ by at most
    one; with it, fewer rows are reassigned when shards or rows are added. Rows that share a ``key`` are assigned first,
    so they stay co-located unless such groups alone fill their shard. In that case the capacity limit takes precedence,
    and ``tiebreak`` determines which rows overflow.

    Null is treated as a regular key. Duplicate rows each get a slot, existing ``shard`` and ``slot`` columns are
    replaced, and empty input returns an empty result. Load is measured in rows, regardless of text length.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = HashRing(shards, virtual_nodes, seed)
    hashed = df.select(
        pack_row(df),
        xxhash64(lit(seed), key).alias("position"),
        col(tiebreak).alias("tiebreak"),
    )

    with brief_snapshot(hashed.select("position", "tiebreak")) as keys:
        duplicate_keys = snapshot(
            keys.groupBy("position").count().filter(col("count") > 1)
        )
        queued = _assign_queues(keys, duplicate_keys, ring)
        block_col = _block(dict(queued.groupBy("queue").count().collect()), ring)
        block_sizes = {
            (queue, block): size
            for queue, block, size in queued.groupBy("queue", block_col)
            .count()
            .collect()
        }

    # The allocation table has one row per block, plus one for each shard that the block fills.
    capacities = _compute_shard_capacities(sum(block_sizes.values()), shards, slack)
    allocations = broadcast(
        literal_table(
            df.sparkSession,
            _allocate_blocks(ring, block_sizes, capacities),
            _ALLOCATION_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("queue", "block").orderBy("position", "tiebreak")
    )
    ranked = (
        _assign_queues(hashed, duplicate_keys, ring)
        .select("*", block_col)
        .withColumn("rank", rank)
    )
    assigned = ranked.join(allocations, ["queue", "block"]).filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return unpack_row(
        assigned,
        {"shard": col("shard"), "slot": expr("first_slot + rank - first_rank")},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard to a new path. A shard may span tasks; its files sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_virtual_node(seed: int, shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{seed}/{shard}/{node}".encode(), digest_size=8).digest(),
        signed=True,
    )


def _assign_queues(
    df: DataFrame, duplicate_keys: DataFrame, ring: HashRing
) -> DataFrame:
    """Add ``count`` for duplicate keys, and ``queue``: the row's arc index, offset by the ring size for unique keys."""
    is_unique = col("count").isNull().cast("int")
    with_counts = df.join(broadcast_if_small(duplicate_keys), "position", "left")
    return compute_once(
        with_counts, "queue", ring.arc(col("position")) + is_unique * len(ring)
    )


def _block(queue_sizes: Mapping[int, int], ring: HashRing) -> Column:
    """Hash each row by key to a ``block`` within its queue, salting keys that have too many rows for one block."""
    rows_per_block = max(
        math.ceil(sum(queue_sizes.values()) / _MAX_FULL_BLOCKS), _MIN_BLOCK_ROWS
    )
    blocks_per_queue = _array_literal(
        [
            queue_sizes.get(queue, 0) // rows_per_block + 1
            for queue in range(2 * len(ring))
        ]
    )
    salt = when(col("count") > rows_per_block, col("tiebreak"))
    return (
        pmod(xxhash64("position", salt), get(blocks_per_queue, "queue"))
        .cast("int")
        .alias("block")
    )


def _array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _compute_shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def _allocate_blocks(
    ring: HashRing, block_sizes: Mapping[tuple[int, int], int], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Probe the ring clockwise for all blocks in lockstep, allocating rows to each node's shard up to its capacity."""
    loads = [0] * len(capacities)
    for queues in (range(len(ring)), range(len(ring), 2 * len(ring))):
        remaining = {
            (queue, block): n_rows
            for (queue, block), n_rows in sorted(block_sizes.items())
            if queue in queues
        }
        for step in range(len(ring)):
            for (queue, block), n_rows in remaining.items():
                shard = ring.owners[(queue + step) % len(ring)]
                if n_allocated := min(n_rows, capacities[shard] - loads[shard]):
                    rank_offset = block_sizes[queue, block] - n_rows
                    yield queue, block, rank_offset + 1, rank_offset + n_allocated, shard, loads[
                        shard
                    ]
                    loads[shard] += n_allocated
                    remaining[queue, block] -= n_allocated
            remaining = {
                block_key: n_rows for block_key, n_rows in remaining.items() if n_rows
            }
