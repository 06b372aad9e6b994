"""Repair conversations into a valid role sequence using minimum-cost edits.

Conversations are repaired in parts of bounded size, and most fit in a single part. Long conversations are ordered with
a ``SplitWindow``, and each part is condensed to its shortest paths between all states. These are then searched
hierarchically, in groups of bounded size, to find the states where the globally optimal path enters and leaves each
part. The result is therefore independent of the split, and no task holds an entire long conversation in memory.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    left,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askframe.llm import edit_lattice as lattice
from askframe.llm.columns import use_small_batches, sanitize_utf8
from askframe.llm.edit_lattice import (
    BLANK,
    CLOSED,
    DUPLICATE,
    EMPTY,
    TRUNCATED,
    EditCosts,
    Layer,
    Move,
)
from askframe.operators.aggregates import join_on_group
from askframe.operators.windows import SplitWindow
from askframe.sources.scratch import snapshot
from askframe.sources.tables import broadcast_if_small

PART_BYTES = 2 << 20
METRIC_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

# Each message counts as at least this many bytes, which caps a part's message count as well as its size.
MIN_MESSAGE_BYTES = 2048
_PARTS_PER_SEARCH = 1024
_TRUNCATION_CHARS = 256

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_PART_KEY_SCHEMA = "conv_id long, part long"
_LAST_MESSAGE_TYPE = "struct<turn: long, role: string>"
_CONDENSED_SCHEMA = f"{_PART_KEY_SCHEMA}, moves array<struct<cost: long, audit: string, source: int, target: int>>, last {_LAST_MESSAGE_TYPE}"
_ROUTED_SCHEMA = (
    f"{_PART_KEY_SCHEMA}, source int, target int, previous {_LAST_MESSAGE_TYPE}"
)
_REPAIRED_SCHEMA = (
    f"{_PART_KEY_SCHEMA}, {', '.join(f'{name} long' for name in METRIC_COLUMNS)}, audit string, "
    "messages array<struct<turn: long, role: string, text: string>>"
)


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Edit messages (``conv_id``, ``turn``, ``role``, ``text``) so that roles match ``(system? (user assistant)+)?``.

    Returns one row per conversation and ``part``, numbered in ascending order, with its repaired ``messages``;
    ``is_whole`` marks conversations that were not split. Roles are matched by their first letter. Only the first fault
    of each message is counted: ``blank`` (only whitespace), ``duplicate`` (role and text seen earlier) or ``truncated``
    (does not end in . ! or ?). Blank and duplicate messages are always deleted. ``gaps`` counts skipped turn numbers,
    and ``illegal`` counts invalid role transitions. ``audit`` is the edit sequence (Delete, Insert, Keep, Rerole) with
    the minimum ``cost``, with ties broken by ASCII order. Inserted messages have a null turn and empty text.

    Messages are sorted by turn (nulls first), then role and text. A null role or text is treated as empty, repeated
    rows count as duplicates, and rows with a null ``conv_id`` form one conversation. Texts are never split or
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    use_small_batches(messages.sparkSession)
    rows = messages.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    sizes = rows.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(_estimate_message_bytes()).alias("size")
    )
    long_convs = broadcast_if_small(snapshot(sizes.where(col("size") > part_bytes)))
    is_long = col("conv_id").eqNullSafe(col("long_id"))

    short_conv_rows = rows.join(long_convs, is_long, "anti").withColumns(
        {"copies": lit(1), "is_seen": lit(False)}
    )
    short_convs = (
        short_conv_rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(lit(0).alias("part"), _collect_sorted_messages())
    )
    repaired_df = _repair_parts(
        short_convs.withColumns(_default_route_columns()), costs
    ).withColumn("is_whole", lit(True))
    if long_convs.isEmpty():
        return repaired_df
    parts = snapshot(
        _split_into_parts(rows.join(long_convs, is_long, "semi"), part_bytes)
    )
    layers = _map_rows(
        parts, lambda rows: map(_PartEditor(costs).condense, rows), _CONDENSED_SCHEMA
    )
    routed_df = join_on_group(
        parts, _compute_part_routes(layers, costs), ["conv_id", "part"]
    )
    return repaired_df.union(
        _repair_parts(routed_df, costs).withColumn("is_whole", lit(False))
    )


def build_repair_reports(repaired_df: DataFrame) -> DataFrame:
    """Return each repaired conversation's metrics, ``audit`` and the SHA-256 of its ``role:text`` lines.

    Partial digests cannot be merged, so all parts of a split conversation are streamed through one task.
    """
    lines = transform(
        "messages", lambda message: concat(message.role, lit(":"), message.text)
    )
    parts = repaired_df.select(
        "conv_id",
        "part",
        *METRIC_COLUMNS,
        "audit",
        "is_whole",
        array_join(lines, "\n").alias("lines"),
    )
    unsplit_reports = parts.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    split_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = to_arrow_schema(unsplit_reports.schema)

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in itertools.groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_build_report(conv_parts)}], schema
            )

    return unsplit_reports.union(
        split_parts.mapInArrow(aggregate_parts, unsplit_reports.schema)
    )


def _build_report(parts: Iterable[dict]) -> dict:
    metrics = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        metrics.update({name: part[name] for name in METRIC_COLUMNS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    return {**metrics, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _estimate_message_bytes() -> Column:
    return greatest(
        octet_length("role").cast("long") + octet_length("text"), lit(MIN_MESSAGE_BYTES)
    )


def _collect_sorted_messages() -> Column:
    return sort_array(
        collect_list(struct("turn", "role", "text", "copies", "is_seen"))
    ).alias("messages")


def _default_route_columns() -> dict[str, Column]:
    return {
        "source": lit(EMPTY),
        "target": lit(CLOSED),
        "previous": lit(None).cast(_LAST_MESSAGE_TYPE),
    }


def _split_into_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Deduplicate rows and collect them into ``messages`` per ``part``.

    ``copies`` counts identical rows, and ``is_seen`` flags a role and text that appeared in an earlier turn.
    """
    content_hash = unhex(
        sha2(concat_ws(":", octet_length("role"), "role", "text"), 256)
    )
    hashed_df = rows.withColumn("content", content_hash)
    turn_key = struct("turn")
    turn_ranges = hashed_df.groupBy("conv_id", "content").agg(
        F.min(turn_key).alias("first"), F.max(turn_key).alias("last")
    )
    joined_df = join_on_group(
        hashed_df, turn_ranges.where("first < last"), ["conv_id", "content"], "left"
    )
    is_seen = coalesce(turn_key > col("first"), lit(False)).alias("is_seen")
    deduplicated_df = joined_df.groupBy(*rows.columns, is_seen).agg(
        count("*").alias("copies")
    )

    # Range boundaries become literals in the query plan, so keep them short. Rows are still sorted by their full text.
    truncated_df = rows.withColumn("text", left("text", lit(_TRUNCATION_CHARS)))
    window = SplitWindow(truncated_df, "conv_id", ["turn", "role", "text"])
    windowed_df = window.apply(
        deduplicated_df, running={"end": _estimate_message_bytes()}, keep_blocks=True
    )
    # Adding the block index stops parts from spanning blocks, so the aggregation reuses the window's partitioning.
    part = expr(f"(end - 1) DIV {part_bytes} + _block").alias("part")
    return (
        windowed_df.groupBy("conv_id", "_block", part)
        .agg(_collect_sorted_messages())
        .drop("_block")
    )


def _compute_part_routes(layers: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each condensed part's optimal ``source`` and ``target`` states, and the ``previous`` message."""

    def get_layers(group: dict) -> list[Layer]:
        return [
            [Move(**move) for move in member["moves"]] for member in group["members"]
        ]

    def condense_groups(groups: list[dict]) -> Iterator[dict]:
        for group in groups:
            yield {
                **group,
                "moves": lattice.condense_layers(get_layers(group)),
                "last": group["members"][-1]["last"],
            }

    def route_groups(groups: list[dict]) -> Iterator[dict]:
        for group in groups:
            moves = _find_best_moves(
                get_layers(group), group["source"], group["target"], costs
            )[: len(group["members"])]
            states = itertools.pairwise(
                [*(move.source for move in moves), group["target"]]
            )
            previous_messages = [
                group["previous"],
                *(member["last"] for member in group["members"]),
            ]
            for member, (source, target), previous in zip(
                group["members"], states, previous_messages
            ):
                yield {
                    **group,
                    "part": member["part"],
                    "source": source,
                    "target": target,
                    "previous": previous,
                }

    members = sort_array(collect_list(struct("part", "moves", "last"))).alias("members")
    groups = snapshot(
        layers.groupBy(
            "conv_id", expr(f"part DIV {_PARTS_PER_SEARCH}").alias("part")
        ).agg(members)
    )
    if groups.where("part > 0").isEmpty():
        return _map_rows(
            groups.withColumns(_default_route_columns()), route_groups, _ROUTED_SCHEMA
        )
    parent_routes = _compute_part_routes(
        _map_rows(groups, condense_groups, _CONDENSED_SCHEMA), costs
    )
    return _map_rows(
        join_on_group(groups, parent_routes, ["conv_id", "part"]),
        route_groups,
        _ROUTED_SCHEMA,
    )


def _find_best_moves(
    layers: list[Layer], source: int, target: int, costs: EditCosts
) -> list[Move]:
    """Return the optimal move for each layer, followed by the closing move if the conversation ends here."""
    layers = (
        [*layers, lattice.build_closing_layer(costs)] if target == CLOSED else layers
    )
    return list(
        lattice.iter_path_moves(
            layers, lattice.find_shortest_path(layers, source, target)
        )
    )


def _repair_parts(routed_df: DataFrame, costs: EditCosts) -> DataFrame:
    return _map_rows(
        routed_df, lambda rows: map(_PartEditor(costs).repair, rows), _REPAIRED_SCHEMA
    )


def _map_rows(
    df: DataFrame, func: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(func(batch.to_pylist())), arrow_schema
            )

    return df.mapInArrow(convert_batches, schema)


class _PartEditor:
    """Edits the parts in a batch, caching search results by signature (the sequence of role initials and faults)."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._layer = functools.cache(
            lambda role_and_fault: lattice.build_message_layer(*role_and_fault, costs)
        )
        self._moves = functools.cache(
            lambda signature, *endpoints: _find_best_moves(
                [*map(self._layer, signature)], *endpoints, costs
            )
        )

    def condense(self, part: dict) -> dict:
        moves = lattice.condense_layers(
            [*map(self._layer, _iter_roles_and_faults(part["messages"]))]
        )
        return {**part, "moves": moves, "last": part["messages"][-1]}

    def repair(self, part: dict) -> dict:
        signature = tuple(_iter_roles_and_faults(part["messages"]))
        moves = self._moves(signature, part["source"], part["target"])
        repaired, audit, cost = [], [], 0
        for move, message in itertools.zip_longest(moves, part["messages"]):
            num_duplicates = message["copies"] - 1 if message else 0
            repaired += _apply_edits(message, move)
            audit.append(move.audit + "D" * num_duplicates)
            cost += move.cost + self._costs.delete * num_duplicates
        return {
            **part,
            **_compute_part_metrics(part, signature),
            "cost": cost,
            "audit": "".join(audit),
            "messages": repaired,
        }


def _iter_roles_and_faults(messages: list[dict]) -> Iterator[tuple[str, str | None]]:
    """Yield each message's role initial and its first fault, if any."""
    seen = set()
    for message in messages:
        dedup_key = (message["role"], message["text"])
        trimmed = message["text"].rstrip(_WHITE_SPACE)
        if not trimmed:
            fault = BLANK
        elif message["is_seen"] or dedup_key in seen:
            fault = DUPLICATE
        else:
            fault = None if trimmed.endswith(_SENTENCE_ENDS) else TRUNCATED
        seen.add(dedup_key)
        yield message["role"][:1], fault


def _compute_part_metrics(part: dict, signature: tuple) -> dict[str, int]:
    metrics = dict.fromkeys(METRIC_COLUMNS, 0)
    previous = part["previous"]
    for message, (role_initial, fault) in zip(part["messages"], signature):
        if fault:
            metrics[fault] += 1
        metrics[BLANK if fault == BLANK else DUPLICATE] += message["copies"] - 1
        metrics["illegal"] += message["copies"] - 1
        if previous:
            metrics["illegal"] += (
                previous["role"][:1] + role_initial not in _VALID_ROLE_TRANSITIONS
            )
            if previous["turn"] is not None:
                metrics["gaps"] += max(message["turn"] - previous["turn"] - 1, 0)
        previous = message
    return metrics


def _apply_edits(message: dict | None, move: Move) -> Iterator[dict]:
    state = move.source
    for edit in move.audit:
        state, role = lattice.next_speaker(state)
        if edit == "I":
            yield {"role": role, "text": ""}
        elif edit != "D":
            yield message if edit == "K" else {**message, "role": role}
