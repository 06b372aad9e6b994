"""Corpus-wide aggregation over n-grams or byte windows without creating a Spark row for each.

A row per n-gram would shuffle ten times the corpus size. Instead, documents are hash-partitioned into blocks of a few
megabytes. Each block pre-aggregates its keys and sends them as compressed columns to the blocks that own their hashes,
which aggregate them and return the results. A hot key therefore arrives once per block, and no step holds more than
about one block of data. Routing depends only on hashes, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from askframe.llm.arrays import find_runs
from askframe.session import shuffle_width

BLOCK_BYTES = 6 << 20
PACKET_SCHEMA = "block int, records int, fields map<string, binary>"

# Equal-length columns of unsigned integers.
Records = dict[str, np.ndarray]

_MIN_BLOCK_BYTES = 512 << 10
_ROW_BYTES = 32


@dataclass(frozen=True)
class BlockRouter:
    """Routes packets of records between ``count`` blocks, preserving record order for each sender-receiver pair.

    Each block sends to at most ``fan_out`` others to keep packets large. With more blocks than that, records take
    multiple hops, each of which replaces one base-``fan_out`` digit of the sender's ID with the receiver's.
    """

    count: int
    fan_out: int

    def owner(self, keys: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to its block. The mapping is monotonic, so sorted keys stay sorted and compress well."""
        return (keys >> 32) * self.count >> 32

    def pack(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        addresses = {
            "sender": np.full(len(receivers), sender, np.uint32),
            "receiver": receivers.astype(np.uint32),
        }
        return _build_packets(fields | addresses, self._spans()[0])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Route packets through all hops but the last, which happens when the caller groups them by ``block``."""
        for span in self._spans()[1:]:
            packets = packets.groupBy("block").applyInArrow(
                _make_relay(span), PACKET_SCHEMA
            )
        return packets

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


class DocumentBlocks:
    """Documents partitioned into blocks of about ``block_bytes``. Repeated reads within a query reuse one shuffle."""

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = 1024
    ):
        total_bytes = (
            docs.agg(
                F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
            ).first()[0]
            or 1
        )
        min_parallelism = min(
            2 * shuffle_width(docs.sparkSession), total_bytes // _MIN_BLOCK_BYTES
        )
        self.router = BlockRouter(
            max(math.ceil(total_bytes / block_bytes), min_parallelism), fan_out
        )
        self._docs = docs.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), self.router.count).cast("int")
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block's documents, sorted in a deterministic order."""
        return self._docs.groupBy("block").applyInArrow(
            lambda docs: func(_sort_docs(docs)), schema
        )

    def map_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but cogroup the documents with ``other`` on ``block``."""
        cogrouped = self._docs.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, rows: func(_sort_docs(docs), rows), schema
        )


def get_block_id(table: pa.Table) -> int:
    return table["block"][0].as_py()


def unpack_packets(packets: pa.Table) -> Records:
    """Decode packets into records, including each record's ``sender``. Return an empty dict if there are no packets."""
    decompressor = zstandard.ZstdDecompressor()
    columns: dict[str, list[np.ndarray]] = {}
    for num_records, fields in zip(
        packets["records"].to_pylist(), packets["fields"].to_pylist()
    ):
        for name, encoded in fields:
            columns.setdefault(name, []).append(
                _decode(encoded, num_records, decompressor)
            )
    return {name: np.concatenate(chunks) for name, chunks in columns.items()}


def _build_packets(records: Records, span: int) -> pa.Table:
    """Group records into one packet per next-hop block."""
    compressor = zstandard.ZstdCompressor(level=1)
    next_block = records["receiver"] // span * span + records["sender"] % span
    order = np.argsort(next_block, kind="stable")
    starts, lengths = find_runs(next_block[order])
    groups = (order[start : start + length] for start, length in zip(starts, lengths))
    fields = [
        [
            (name, _encode(column[indices], compressor))
            for name, column in records.items()
        ]
        for indices in groups
    ]
    return pa.table(
        {
            "block": next_block[order[starts]].astype(np.int32),
            "records": lengths.astype(np.int32),
            "fields": pa.array(fields, pa.map_(pa.string(), pa.binary())),
        }
    )


def _encode(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode values if sorted, then compress by byte plane so that mostly zero high bytes take little space."""
    is_sorted = bool((values[1:] >= values[:-1]).all())
    stored = (
        np.concatenate([values[:1], values[1:] - values[:-1]]) if is_sorted else values
    )
    planes = np.ascontiguousarray(stored.view(np.uint8).reshape(len(values), -1).T)
    stream = compressor.compressobj(size=values.nbytes)
    chunks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([is_sorted]), *chunks, stream.flush()])


def _decode(
    encoded: bytes, num_records: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(encoded[1:]), np.uint8).reshape(
        -1, num_records
    )
    stored = np.stack(planes, axis=1).view(f"u{len(planes)}").ravel()
    return stored.cumsum(dtype=stored.dtype) if encoded[0] else stored


def _make_relay(span: int) -> Callable[[pa.Table], pa.Table]:
    return lambda packets: _build_packets(unpack_packets(packets), span)


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
