"""Edit lattice and shortest-path search for repairing the role order of a conversation.

A node pairs the number of messages consumed with a state of the grammar ``(system? (user assistant)+)?``. A layer holds
the moves that consume one message: optional inserts followed by Keep, Rerole or Delete. A path's audit string consists
of the initials of its edits. The audit strings from a node to a given layer are prefix-free, so the lexicographically
smallest one through a node is the smallest prefix followed by the smallest suffix.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# States: no messages yet, the role of the last message, and end of conversation.
EMPTY, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
_OPEN_STATES = (EMPTY, SYSTEM, USER, ASSISTANT)

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for truncated messages that are not deleted. Keep has zero cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("No cost may be negative, and inserts must not be free")


class Move(NamedTuple):
    """A state transition spanning one or more layers."""

    cost: int
    audit: str
    source: int
    target: int


Layer = Sequence[Move]


def next_speaker(state: int) -> tuple[int, str]:
    """Return the state after the next message and the only role an edit can assign to that message."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


def build_message_layer(
    role_initial: str, defect: str | None, costs: EditCosts
) -> Layer:
    """Build the moves that consume one message, given the first letter of its role."""
    moves = []
    penalty = costs.truncated * (defect == TRUNCATED)
    for cost, audit, source, state in _iter_insert_moves(costs):
        moves.append(Move(cost + costs.delete, audit + "D", source, state))
        if defect in (BLANK, DUPLICATE):
            continue
        target, role = next_speaker(state)
        moves.append(Move(cost + penalty + costs.rerole, audit + "R", source, target))
        if role_initial == role[0] or (role_initial, state) == ("s", EMPTY):
            moves.append(
                Move(
                    cost + penalty,
                    audit + "K",
                    source,
                    SYSTEM if role_initial == "s" else target,
                )
            )
    return _keep_cheapest_moves(moves)


def build_closing_layer(costs: EditCosts) -> Layer:
    """Build the moves that close the conversation after the last message."""
    return _keep_cheapest_moves(
        move._replace(target=CLOSED)
        for move in _iter_insert_moves(costs)
        if move.target in (EMPTY, ASSISTANT)
    )


def find_shortest_path(
    layers: Sequence[Layer], source: int, target: int
) -> Move | None:
    """Find the minimum-cost path through ``layers`` with bidirectional Dijkstra, or return None if there is no path.

    Ties are broken by the smallest audit string. The search continues while the two heaps could still match the best
    cost found. By the end, every node on every shortest path has been settled by one frontier, so each such path
    contains a move where the frontiers were found to meet.
    """
    forward = _SearchFrontier(layers, source, is_reverse=False)
    reverse = _SearchFrontier(layers[::-1], target, is_reverse=True)
    best = min(
        [*forward.settle(reverse), *reverse.settle(forward)], default=(math.inf, "")
    )
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best[0]
    ):
        frontier, opposite = (
            (forward, reverse)
            if forward.heap[0] <= reverse.heap[0]
            else (reverse, forward)
        )
        best = min([best, *frontier.settle(opposite)])
    return Move(*best, source, target) if best[0] < math.inf else None


def iter_path_moves(layers: Sequence[Layer], path: Move) -> Iterator[Move]:
    """Yield the move that ``path`` takes in each layer."""
    state, audit_offset = path.source, 0
    for layer in layers:
        move = next(
            move
            for move in layer
            if move.source == state and path.audit.startswith(move.audit, audit_offset)
        )
        state, audit_offset = move.target, audit_offset + len(move.audit)
        yield move


def condense_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse layers into one move per shortest path, replacing each audit string with an order-preserving letter."""
    endpoints = itertools.product(_OPEN_STATES, {move.target for move in layers[-1]})
    paths = sorted(
        filter(None, (find_shortest_path(layers, *pair) for pair in endpoints)),
        key=lambda path: path.audit,
    )
    return [
        path._replace(audit=chr(ord("a") + rank)) for rank, path in enumerate(paths)
    ]


def _iter_insert_moves(costs: EditCosts) -> Iterator[Move]:
    """Yield moves of zero to two inserts from each open state. A third would only repeat the state after the first."""
    for source in _OPEN_STATES:
        state = source
        for num_inserts in range(3):
            yield Move(num_inserts * costs.insert, "I" * num_inserts, source, state)
            state, _ = next_speaker(state)


def _keep_cheapest_moves(moves: Iterable[Move]) -> Layer:
    return tuple(
        {
            (move.source, move.target): move for move in sorted(moves, reverse=True)
        }.values()
    )


class _SearchFrontier:
    """One direction of the search. Cost ties settle shallower nodes first, since zero-cost moves can extend them."""

    def __init__(self, layers: Sequence[Layer], start_state: int, is_reverse: bool):
        self._layers = layers
        self._is_reverse = is_reverse
        self.heap = [(0, 0, "", start_state)]
        self.settled: dict[tuple[int, int], tuple[int, str]] = {}

    def settle(self, opposite: _SearchFrontier) -> Iterator[tuple[int, str]]:
        """Settle the nearest node and yield the cost and audit string of each full path linking it to ``opposite``."""
        cost, depth, audit, state = heapq.heappop(self.heap)
        if (depth, state) in self.settled or depth == len(self._layers):
            return
        self.settled[depth, state] = cost, audit
        for move in self._layers[depth]:
            from_state, to_state = (
                (move.target, move.source)
                if self._is_reverse
                else (move.source, move.target)
            )
            if from_state == state:
                extended_audit = self._joined(audit, move.audit)
                heapq.heappush(
                    self.heap, (cost + move.cost, depth + 1, extended_audit, to_state)
                )
                if remainder := opposite.settled.get(
                    (len(self._layers) - depth - 1, to_state)
                ):
                    yield cost + move.cost + remainder[0], self._joined(
                        extended_audit, remainder[1]
                    )

    def _joined(self, audit: str, extension: str) -> str:
        return extension + audit if self._is_reverse else audit + extension
