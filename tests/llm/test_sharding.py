import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from askframe.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import evaluate, plan_of, collect_sorted_rows


def assert_balanced_and_gapless(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    slots_by_shard = {
        shard: [
            slot
            for assigned_shard, slot in sorted(assignments)
            if assigned_shard == shard
        ]
        for shard in range(num_shards)
    }
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert sum(map(len, slots_by_shard.values())) == len(assignments)
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_position_maps_to_next_ring_point_clockwise(spark):
    ring = HashRing(3, 5, seed=1)
    positions = [
        -(2**63),
        2**63 - 1,
        *(point + offset for point in ring.points for offset in (-1, 0, 1)),
    ]
    expected = [
        bisect.bisect_left(ring.points, position) % len(ring) for position in positions
    ]
    assert evaluate(spark, ring.arc, positions, "long") == expected


def test_assignment_skips_only_full_shards(spark):
    ids_df = spark.range(2000).toDF("doc_id")
    ring = HashRing(5, 3, seed=0)
    sharded_df = assign_shards(ids_df, 5, slack=0.1, virtual_nodes=3)
    assignments = sharded_df.withColumn("at", xxhash64(lit(0), "doc_id")).collect()
    loads = Counter(row.shard for row in assignments)
    assert max(loads.values()) == 440
    for row in assignments:
        probe_order = (ring.owners * 2)[bisect.bisect_left(ring.points, row.at) :]
        assert all(
            loads[skipped_shard] == 440
            for skipped_shard in probe_order[: probe_order.index(row.shard)]
        )


def test_assignment_without_slack_matches_sequential_ring_probing(spark):
    ids_df = spark.range(503).toDF("doc_id")
    ring = HashRing(5, 4, seed=0)
    positions = dict(collect_sorted_rows(ids_df, "doc_id", xxhash64(lit(0), "doc_id")))
    arcs = {
        doc_id: bisect.bisect_left(ring.points, position) % len(ring)
        for doc_id, position in positions.items()
    }
    capacities = [101, 101, 101, 100, 100]
    loads = Counter()
    assignments = {}
    for step in range(len(ring)):
        for doc_id in sorted(
            arcs.keys() - assignments,
            key=lambda doc_id: (arcs[doc_id], positions[doc_id]),
        ):
            shard = ring.owners[(arcs[doc_id] + step) % len(ring)]
            if loads[shard] < capacities[shard]:
                assignments[doc_id] = doc_id, shard, loads[shard]
                loads[shard] += 1
    assert collect_sorted_rows(assign_shards(ids_df, 5, virtual_nodes=4)) == sorted(
        assignments.values()
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    ids_df = spark.range(6001).toDF("doc_id")
    before, after = (
        collect_sorted_rows(assign_shards(ids_df, num_shards)) for num_shards in (8, 9)
    )
    assert_balanced_and_gapless([row[1:] for row in before], 8)
    assert_balanced_and_gapless([row[1:] for row in after], 9)
    assert sum(old[1] != new[1] for old, new in zip(before, after)) < 0.2 * 6001
    assert collect_sorted_rows(assign_shards(ids_df.repartition(5), 8)) == before


def test_rows_with_same_key_are_colocated_unless_shard_overflows(spark):
    small_groups = [(n, f"text {n // 5 if n < 200 else n}") for n in range(1000)]
    shards_by_text = defaultdict(set)
    for text, shard in collect_sorted_rows(
        assign_shards(documents(spark, small_groups), 8, key="text"), "text", "shard"
    ):
        shards_by_text[text].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}

    skewed_df = documents(
        spark, [(n, "hot" if n % 3 == 0 else str(n)) for n in range(3000)]
    )
    assert_balanced_and_gapless(
        collect_sorted_rows(assign_shards(skewed_df, 8, key="text"), "shard", "slot"), 8
    )


def test_assigns_slots_to_edge_case_rows_without_python_udfs(spark, tmp_path):
    rows = [(None, None), (None, ""), (1, "a"), (1, "a"), (2, "long " * 100_000)]
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 3)
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "queue", "`a.b`") == [
        (*row, "mine", "mine") for row in rows
    ]
    assert_balanced_and_gapless(collect_sorted_rows(sharded_df, "shard", "slot"), 3)
    assert "Python" not in plan_of(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot"
    ) == collect_sorted_rows(sharded_df, "shard", "slot")
    with pytest.raises(ValueError):
        assign_shards(sharded_df, 0)
