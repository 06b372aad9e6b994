"""Test graph traversals and cascading deletes against pure-Python reference implementations."""

import random

import pytest
from pyspark.sql.functions import col, expr, isnull

from askframe.operators import closure
from askframe.operators.closure import (
    transitive_closure,
    find_shortest_paths,
    with_ancestors,
)
from askframe.operators.constraints import ForeignKey
from askframe.operators.mutations import cascade_deletes
from askframe.plans.staff.maintenance import (
    cascade_staff_deletes,
    delete_employees,
    restrict_staff_deletes,
)
from askframe.plans.staff.reports import manager_teams
from askframe.sources.scratch import counted_snapshot
from askframe.sources.tables import read_table
from tests.support import make_df, collect_sorted_rows, write_table


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        tuple(rng.choices([None, *range(num_nodes)], k=2)) for _ in range(num_edges)
    ]


def reference_traversal(start, edges, max_depth):
    paths, frontier = {start: [start]}, [start]
    while frontier:
        node = frontier.pop(0)
        for target in sorted(
            target for source, target in edges if source == node and target is not None
        ):
            if target not in paths and len(paths[node]) <= (max_depth or len(edges)):
                paths[target] = [*paths[node], target]
                frontier.append(target)
    return [
        (start, node, len(path) - 1, path)
        for node, path in paths.items()
        if node != start
    ]


@pytest.fixture
def stored_counts(monkeypatch):
    """Record the row count of each snapshot materialized by the closure operators."""
    counts = []

    def snapshot_spy(*args):
        snapshot_df, count = counted_snapshot(*args)
        counts.append(count)
        return snapshot_df, count

    monkeypatch.setattr(closure, "counted_snapshot", snapshot_spy)
    return counts


@pytest.mark.parametrize("max_depth", [2, None])
def test_shortest_paths_break_ties_lexicographically(spark, monkeypatch, max_depth):
    monkeypatch.setattr(closure, "_LEVELS_PER_TABLE", 2)
    edges = random_edges(0, 25, 70)
    start_nodes = [0, 0, 3, 7, 99, None]
    paths_df = find_shortest_paths(
        make_df(spark, zip(start_nodes), "x int"),
        make_df(spark, edges, "node int, path int"),
        "node",
        "path",
        max_depth,
    )
    assert collect_sorted_rows(paths_df) == sorted(
        row
        for start in (0, 3, 7)
        for row in reference_traversal(start, edges, max_depth)
    )


def test_shortest_paths_materialize_only_reachable_nodes(spark, stored_counts):
    tree_df = spark.range(2, 200_000).selectExpr("id DIV 2 AS parent", "id AS child")
    assert (
        find_shortest_paths(spark.range(5, 6), tree_df, "parent", "child", 3).count()
        == 14
    )
    assert stored_counts == [2, 4, 8]


@pytest.mark.parametrize("max_depth", [1, 3])
def test_transitive_closure_respects_max_depth(spark, max_depth):
    edges = random_edges(1, 30, 45)
    closure_df = transitive_closure(
        make_df(spark, edges, "a int, b int"), "a", "b", max_depth
    ).filter("a <> b")
    assert collect_sorted_rows(closure_df) == sorted(
        row[:3]
        for start in range(30)
        for row in reference_traversal(start, edges, max_depth)
    )


def test_manager_teams_stops_at_depth_three_and_handles_cycles(spark, tmp_path):
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 7, 7: 6, 8: 8}
    active_flags = {1: True, 3: True, 4: False, 6: True, 8: True}
    rows = [
        {"employee_id": key, "manager_id": manager} for key, manager in managers.items()
    ]
    directors = [
        row | {"title": "Director", "is_active": active_flags.get(row["employee_id"])}
        for row in rows
    ]
    write_table(tmp_path, "employees", directors)
    paths = [[1, 2], [1, 2, 3], [1, 2, 3, 4], [3, 4], [3, 4, 5], [6, 7]]
    assert collect_sorted_rows(manager_teams(spark, str(tmp_path))) == [
        (path[0], path[-1], len(path) - 1, path) for path in paths
    ]


def test_staff_deletes_apply_each_on_delete_rule_and_are_idempotent(
    spark, tmp_path, warehouse
):
    staff = [
        (1, None, False),
        (2, 1, True),
        (3, 2, None),
        (4, 5, True),
        (5, 4, False),
        (6, 6, True),
        (7, 99, True),
    ]
    write_table(
        tmp_path,
        "employees",
        [dict(zip(["employee_id", "manager_id", "is_active"], row)) for row in staff],
    )
    actual = collect_sorted_rows(
        cascade_staff_deletes(spark, str(tmp_path), warehouse.root)
    )
    deleted = ("deleted", None)
    cascaded = ("cascaded", None)
    cleared = ("cleared", None)
    assert [row[2:] for row in actual[:7]] == [
        deleted,
        cascaded,
        cascaded,
        cascaded,
        deleted,
        ("kept", 6),
        ("kept", 99),
    ]
    assert [row[2:] for row in actual[7:]] == [
        deleted,
        cleared,
        ("kept", 2),
        cleared,
        deleted,
        ("kept", 6),
        ("kept", 99),
    ]
    for rule in ("cascade", "set_null"):
        stored_df = warehouse.read(f"employees_{rule}")
        assert stored_df.dtypes == read_table(spark, str(tmp_path), "employees").dtypes
        assert collect_sorted_rows(
            delete_employees(stored_df, ~col("is_active"), rule).remaining
        ) == collect_sorted_rows(stored_df)


def test_cascade_over_long_manager_chain_takes_few_iterations(spark, stored_counts):
    chain_df = spark.range(1000).selectExpr("id AS employee_id", "id - 1 AS manager_id")
    assert collect_sorted_rows(
        delete_employees(chain_df, expr("employee_id = 2"), "cascade").remaining
    ) == [(0, -1), (1, 0)]
    assert len(stored_counts) == 11


def test_cascade_deletes_reach_fixed_point_with_cyclic_foreign_keys(spark):
    rng = random.Random(5)

    def random_nullable_id(upper_bound):
        return rng.choice([None, rng.randrange(upper_bound)])

    people = [
        (key, random_nullable_id(32), random_nullable_id(32), rng.randrange(13))
        for key in [*range(30), 4, 5]
    ]
    units = [(key, rng.randrange(30), random_nullable_id(30)) for key in range(12)]
    tables = {
        "people": make_df(spark, people, "id int, boss int, mentor int, unit int"),
        "units": make_df(spark, units, "id int, head int, deputy int"),
    }
    fks_to_people = {
        column: ForeignKey((column,), "people", ("id",))
        for column in ("boss", "mentor", "head")
    }
    foreign_keys = {
        "people": [
            fks_to_people["boss"],
            fks_to_people["mentor"],
            ForeignKey(("unit",), "units", ("id",)),
        ],
        "units": [
            ForeignKey(("deputy",), "people", ("id",), "set null"),
            fks_to_people["head"],
        ],
    }
    deletions = cascade_deletes(tables, {"units": col("id") < 2}, foreign_keys)

    deleted_people, deleted_units = set(), {0, 1}
    for _ in people:
        deleted_people |= {
            key
            for key, boss, mentor, unit in people
            if {boss, mentor} & deleted_people or unit in deleted_units
        }
        deleted_units |= {key for key, head, _ in units if head in deleted_people}
    assert 2 < len(deleted_units) < len(units)
    remaining_people = {
        row
        for row in people
        if not ({row[1], row[2]} & deleted_people or row[3] in deleted_units)
    }
    assert set(collect_sorted_rows(deletions["people"].remaining)) == remaining_people
    remaining_units = [
        (key, head, None if deputy in deleted_people else deputy)
        for key, head, deputy in units
        if key not in deleted_units
    ]
    assert collect_sorted_rows(deletions["units"].remaining) == remaining_units


def test_cascade_deletes_support_self_referencing_composite_key(spark):
    rows = [
        ("a", 1, None, None),
        ("a", 2, "a", 1),
        ("b", 1, "a", 2),
        ("b", 2, "a", None),
        ("c", 1, "b", 2),
    ]
    tables = {
        "parts": make_df(spark, rows, "kind string, no int, in_kind string, in_no int")
    }
    foreign_key = ForeignKey(("in_kind", "in_no"), "parts", ("kind", "no"))
    deletion = cascade_deletes(
        tables, {"parts": isnull("in_kind")}, {"parts": [foreign_key]}
    )["parts"]
    assert collect_sorted_rows(deletion.remaining) == rows[3:]


def test_pending_time_off_blocks_deleting_employee_and_ancestors(
    spark, tmp_path, warehouse
):
    staff = {
        1: (None, False, None, "restricted"),
        2: (1, True, "Approved", "kept"),
        3: (2, True, "Pending", "kept"),
        4: (1, False, "Approved", "deleted"),
        5: (4, None, None, "cascaded"),
        6: (7, False, None, "restricted"),
        7: (6, False, "Pending", "restricted"),
        8: (7, False, None, "deleted"),
        9: (99, False, "Pending", "restricted"),
    }
    rows = [
        {
            "employee_id": key,
            "manager_id": manager,
            "is_active": is_active,
            "time_off": status and [{"status": status}],
        }
        for key, (manager, is_active, status, _) in staff.items()
    ]
    write_table(tmp_path, "employees", rows)
    outcomes_df = restrict_staff_deletes(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_rows(outcomes_df) == [
        (key, row[-1]) for key, row in staff.items()
    ]
    assert (
        warehouse.read("employees").dtypes
        == read_table(spark, str(tmp_path), "employees").dtypes
    )
    assert collect_sorted_rows(warehouse.read("employees"), "employee_id") == [
        (1,),
        (2,),
        (3,),
        (6,),
        (7,),
        (9,),
    ]


def test_ancestor_lookup_over_long_chain_takes_few_iterations(spark, stored_counts):
    chain_df = spark.range(1, 100).selectExpr("id AS node", "id - 1 AS parent")
    assert collect_sorted_rows(
        with_ancestors(spark.range(40, 41).toDF("node"), chain_df)
    ) == list(zip(range(41)))
    assert stored_counts == [1, 2, 4, 8, 16, 9, 0]


def test_restricted_deletes_match_per_row_reference(spark):
    rng = random.Random(3)
    people = [
        (key, *(rng.choice([None, rng.randrange(count)]) for count in (42, 13)))
        for key in [*range(40), 4, 5]
    ]
    units = [(key, rng.randrange(40)) for key in range(12)]
    debtor_ids = [rng.randrange(40) for _ in range(4)] * 2 + [None, 99]
    tables = {
        "people": make_df(spark, people, "id int, boss int, unit int"),
        "units": make_df(spark, units, "id int, head int"),
        "loans": make_df(spark, zip(debtor_ids), "debtor int"),
    }
    foreign_keys = {
        "people": [
            ForeignKey(("boss",), "people", ("id",)),
            ForeignKey(("unit",), "units", ("id",)),
        ],
        "units": [ForeignKey(("head",), "people", ("id",))],
        "loans": [ForeignKey(("debtor",), "people", ("id",), "restrict")],
    }
    deletions = cascade_deletes(tables, {"people": col("id") % 3 > 0}, foreign_keys)

    def simulate_cascade(person_id):
        deleted_people = {person_id}
        for _ in people:
            deleted_units = {key for key, head in units if head in deleted_people}
            deleted_people |= {
                key
                for key, boss, unit in people
                if boss in deleted_people or unit in deleted_units
            }
        return deleted_people

    cascades = {key: simulate_cascade(key) for key in range(40) if key % 3}
    restricted_people = {
        key for key, affected_ids in cascades.items() if affected_ids & set(debtor_ids)
    }
    deleted_people = set().union(
        *(
            affected_ids
            for key, affected_ids in cascades.items()
            if key not in restricted_people
        )
    )
    assert restricted_people - set(debtor_ids) and deleted_people - set(cascades)
    outcomes = collect_sorted_rows(deletions["people"].outcomes, "id", "outcome")
    assert {
        key for key, outcome in outcomes if outcome == "restricted"
    } == restricted_people
    assert {
        key for key, outcome in outcomes if outcome in ("deleted", "cascaded")
    } == deleted_people
    assert collect_sorted_rows(deletions["units"].remaining) == [
        (key, head) for key, head in units if head not in deleted_people
    ]
    assert collect_sorted_rows(deletions["loans"].remaining) == collect_sorted_rows(
        tables["loans"]
    )


def test_foreign_key_rejects_unknown_on_delete_rule():
    with pytest.raises(ValueError, match="no action"):
        ForeignKey(("boss",), "people", ("id",), "no action")
