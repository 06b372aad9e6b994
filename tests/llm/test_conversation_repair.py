"""Tests for conversation repair. All conversations are synthetic."""

import functools
import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from askframe.llm import conversation_repair
from askframe.llm import edit_lattice as lattice
from askframe.llm.conversation_repair import (
    MIN_MESSAGE_BYTES,
    repair_conversations,
    build_repair_reports,
)
from askframe.llm.edit_lattice import CLOSED, EMPTY, EditCosts
from askframe.operators import windows
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def enumerate_repairs(messages, costs, max_inserts):
    """Yield the cost, audit string and role initials of every edit sequence with at most ``max_inserts`` inserts."""
    options = [
        (costs.insert, "I", role, messages, max_inserts - 1)
        for role in "ua"
        if max_inserts
    ]
    if messages:
        (original_role, defect), penalty = messages[0], costs.truncated * (
            messages[0][1] == "truncated"
        )
        edits = [
            (penalty, "K", original_role),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
        allowed_edits = [
            (costs.delete, "D", ""),
            *(edits if defect in (None, "truncated") else []),
        ]
        options += [(*edit, messages[1:], max_inserts) for edit in allowed_edits]
    else:
        yield 0, "", ""
    for cost, edit, role, remaining_messages, remaining_inserts in options:
        for remaining_cost, audit, roles in enumerate_repairs(
            remaining_messages, costs, remaining_inserts
        ):
            yield cost + remaining_cost, edit + audit, role + roles


def reference_report(rows, costs=EditCosts()):
    """Recursively compute the expected repair report for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for index, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        defects.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else non_whitespace[-1] not in ".!?" and "truncated"
            )
        )

    @functools.cache
    def find_best_repair(position, last_role, consecutive_inserts):
        options = [(0, "", ())] if position == len(rows) and last_role in "^a" else []
        edits = [
            (costs.insert, "I", role, "")
            for role in ("user", "assistant")
            if consecutive_inserts < 3
        ]
        if position < len(rows):
            cost, audit, lines = find_best_repair(position + 1, last_role, 0)
            options.append((cost + costs.delete, "D" + audit, lines))
            if defects[position] not in ("blank", "duplicate"):
                (_, original_role, text), penalty = rows[position], costs.truncated * (
                    defects[position] == "truncated"
                )
                edits += [
                    (penalty + costs.rerole, "R", role, text)
                    for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", original_role, text))
        for edit_cost, edit, role, text in edits:
            if last_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                cost, audit, lines = (
                    find_best_repair(position, role[0], consecutive_inserts + 1)
                    if edit == "I"
                    else find_best_repair(position + 1, role[0], 0)
                )
                options.append(
                    (cost + edit_cost, edit + audit, (f"{role}:{text}", *lines))
                )
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = find_best_repair(0, "^", 0)
    turns = {row[0] for row in rows} - {None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in itertools.pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        (conv_id, *reference_report(messages, costs))
        for conv_id, messages in conversations.items()
    }


def random_message_rows(seed, lengths):
    rng = random.Random(seed)
    rows = []
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for turn in range(length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 8
                + ["user", "system", "tool", "agent", "", None]
            )
            text = rng.choice(
                [f"Line {turn}.", f"Why {turn}? \n"] * 4
                + [f"cut {turn}", "Yes!", "é\xa0", " \t", None]
            )
            row = conv_id, rng.choice([turn] * 12 + [turn + 3, -2, None]), role, text
            rows += [row] * rng.choice([1] * 9 + [3])
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), CHEAP_INSERTS, EditCosts(0, 0, 1, 0), EditCosts(9, 9, 1, 0)]
)
def test_shortest_path_matches_brute_force_minimum(costs):
    rng = random.Random(1)
    for _ in range(40):
        defects = [None, None, None, "truncated", "blank"]
        messages = [
            (rng.choice("suuaat"), rng.choice(defects)) for _ in range(rng.randrange(4))
        ]
        layers = [
            *(lattice.build_message_layer(*message, costs) for message in messages),
            lattice.build_closing_layer(costs),
        ]
        valid_repairs = [
            (cost, audit)
            for cost, audit, roles in enumerate_repairs(messages, costs, 3)
            if VALID_ROLE_PATTERN.fullmatch(roles)
        ]
        assert lattice.find_shortest_path(layers, EMPTY, CLOSED)[:2] == min(
            valid_repairs
        )


def test_repair_returns_expected_reports_and_messages(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi!"),
        (1, 5, "user", "and"),
        (2, None, "assistant", None),
    ]
    repaired = repair_conversations(make_df(spark, rows, MESSAGES_SCHEMA))
    assert collect_sorted_rows(
        build_repair_reports(repaired).drop("repaired_sha256")
    ) == [
        (1, 2, 0, 1, 1, 3, 5, "KKDRD"),
        (2, 0, 1, 0, 0, 0, 2, "D"),
    ]
    assert collect_sorted_rows(
        repaired, "conv_id", "messages.role", "messages.turn"
    ) == [
        (1, ["system", "user", "assistant"], [0, 1, 4]),
        (2, [], []),
    ]


def test_inserts_message_when_insert_is_cheapest(spark):
    repaired = repair_conversations(
        make_df(spark, [(1, 0, "assistant", "Done.")], MESSAGES_SCHEMA), CHEAP_INSERTS
    )
    assert collect_sorted_rows(repaired, "audit", "messages.role", "messages.text") == [
        ("IK", ["user", "assistant"], ["", "Done."])
    ]


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS])
def test_malformed_conversation_repairs_match_reference(spark, costs):
    rows = random_message_rows(2, [5, *range(1, 13)] * 12)
    repaired = repair_conversations(
        with_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA)), costs
    )
    assert set(
        collect_sorted_rows(build_repair_reports(repaired))
    ) == reference_reports(rows, costs)


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS])
def test_chunking_respects_size_limit_and_preserves_results(spark, monkeypatch, costs):
    monkeypatch.setattr(conversation_repair, "_PARTS_PER_SEARCH", 5)
    monkeypatch.setattr(windows, "MIN_BLOCK_ROWS", 30)
    rows = [
        *random_message_rows(3, [40, 200, 3, 9, 9, 17]),
        *[(7, 1, "user", "Again.")] * 150,
    ]
    repaired = repair_conversations(
        make_df(spark, rows, MESSAGES_SCHEMA), costs, part_bytes=4 * MIN_MESSAGE_BYTES
    )
    assert set(
        collect_sorted_rows(build_repair_reports(repaired))
    ) == reference_reports(rows, costs)
    assert (
        max(
            len(re.sub("[DI]", "", audit))
            for (audit,) in collect_sorted_rows(repaired, "audit")
        )
        == 4
    )


def test_long_text_is_not_truncated(spark):
    rows = [
        (1, 0, "user", "word " * 1_000_000 + "end?"),
        (1, 1, "user", "Yes."),
        (1, 2, "user", " " * 100_000),
    ]
    assert set(
        collect_sorted_rows(
            build_repair_reports(
                repair_conversations(make_df(spark, rows, MESSAGES_SCHEMA))
            )
        )
    ) == reference_reports(rows)


def test_empty_input_returns_no_reports(spark):
    assert (
        build_repair_reports(
            repair_conversations(make_df(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
