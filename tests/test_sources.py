import itertools
import json
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from askframe.loaders.migration import copy_tables
from askframe.sources import layout, scratch, tables
from askframe.sources.locations import Database, DataFolder
from askframe.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    evaluate,
    make_df,
    plan_of,
    collect_sorted_rows,
    sample_dir,
)

MIXED_TYPES_SCHEMA = "id int, text string, at timestamp, clock timestamp_ntz, day date, amount decimal(18,2), score double"


@pytest.fixture
def awkward_values(spark):
    fragments = [
        "",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "NULL",
        "é😀",
        "#",
        "\t",
        "\0",
        "﻿",
    ]
    texts = [None, "x" * 100_000, *map("".join, itertools.product(fragments, repeat=3))]
    naive_timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    values = (
        naive_timestamp.replace(tzinfo=timezone.utc),
        naive_timestamp,
        date(1500, 1, 1),
        Decimal("-9999999999999999.99"),
        float("nan"),
    )
    return make_df(
        spark,
        [(n, text, *(values if n % 2 else [None] * 5)) for n, text in enumerate(texts)],
        MIXED_TYPES_SCHEMA,
    )


def test_interrupted_publish_leaves_all_tables_unchanged(spark, warehouse):
    with warehouse.publish() as draft:
        draft.replace("a", spark.range(1))
        draft.replace("b", spark.range(2))
    with pytest.raises(KeyboardInterrupt), warehouse.publish() as draft:
        draft.replace("a", spark.range(10))
        raise KeyboardInterrupt
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (1, 2)

    warehouse.replace("a", spark.range(5))
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (5, 2)
    assert warehouse.version(1).read("a").count() == 1

    def get_obsolete_row_counts(keep_versions: int) -> list[int]:
        return sorted(
            spark.read.parquet(folder).count()
            for folder in warehouse.obsolete_folders(keep_versions)
        )

    with warehouse.publish() as draft:
        draft.replace("b", spark.range(7))
        assert (get_obsolete_row_counts(2), get_obsolete_row_counts(1)) == (
            [10],
            [1, 10],
        )


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publish() as draft:
        draft.replace("a", spark.range(1))
        warehouse.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_append_accumulates_rows_and_rejects_schema_mismatch(spark, warehouse):
    with warehouse.publish() as draft:
        for _ in range(2):
            draft.append(
                "t",
                make_df(spark, [("01", 1), ("1", 2)], "code string, n int"),
                ["code"],
            )
        with pytest.raises(ValueError):
            draft.append("t", spark.range(1))
    assert collect_sorted_rows(warehouse.read("t")) == [
        ("01", 1),
        ("01", 1),
        ("1", 2),
        ("1", 2),
    ]
    with pytest.raises(KeyError):
        warehouse.read("u")


def test_materialized_view_updates_on_refresh(spark, warehouse):
    warehouse.materialize("stored_numbers", spark.range(3))
    warehouse.materialize("stored_numbers", spark.range(1))
    assert collect_sorted_rows(spark.sql("SELECT * FROM stored_numbers")) == [(0,)]


def test_upsert_writes_only_changes_until_compaction_threshold(spark, warehouse):
    def upsert_and_count_written_rows(ids: range, seq: int) -> int:
        existing_files = (
            set(warehouse.read("t").inputFiles())
            if "t" in warehouse.version()
            else set()
        )
        changes = spark.range(ids.start, ids.stop, ids.step).withColumn("seq", lit(seq))
        with warehouse.publish() as draft:
            layout.upsert(draft, "t", changes, ["id"], "seq")
        return spark.read.parquet(
            *map(unquote, set(warehouse.read("t").inputFiles()) - existing_files)
        ).count()

    assert upsert_and_count_written_rows(range(60_000), 2) == 60_000
    assert upsert_and_count_written_rows(range(0, 60_000, 200), 3) == 300
    assert upsert_and_count_written_rows(range(0, 60_000, 100), 1) == 600
    assert collect_sorted_rows(warehouse.read("t")) == [
        (n, 2 if n % 200 else 3) for n in range(60_000)
    ]
    assert upsert_and_count_written_rows(range(30_000, 100_000), 4) == 100_000
    assert "Exchange" not in plan_of(warehouse.read("t"))


def test_remove_superseded_deletes_only_folders_written_by_same_instance(
    spark, warehouse
):
    Warehouse(spark, warehouse.root).replace("t", spark.range(1))
    for row_count in (2, 3, 4):
        warehouse.replace("t", spark.range(row_count))
    warehouse.remove_superseded(keep_versions=2)
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.obsolete_folders()
    ] == [1, 3]


def test_upsert_preserves_rows_written_by_replace(spark, warehouse):
    with warehouse.publish() as draft:
        draft.replace("t", spark.range(3))
        layout.upsert(draft, "t", spark.range(2, 4), ["id"], "id")
    assert collect_sorted_rows(warehouse.read("t"), "id") == [(0,), (1,), (2,), (3,)]


def test_folder_names_are_path_safe_and_unique(spark):
    values = [
        "toys",
        "Toys",
        "toys/games",
        "toys-games",
        "__HIVE_DEFAULT_PARTITION__",
        "..",
        "é",
        "x" * 300,
    ]
    names = evaluate(spark, layout.folder_name, values)
    assert names[0] == "toys" and len(set(names)) == len(values)
    assert all(re.fullmatch("[a-z0-9_-]{1,100}", name) for name in names)


def test_broadcast_hint_requires_known_size_within_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = scratch.snapshot(session.range(10))
    assert "Broadcast" in plan_of(
        session.range(9).join(tables.broadcast_if_small(lookup), "id")
    )
    assert "Broadcast" not in plan_of(
        session.range(9).join(tables.broadcast_if_small(session.range(9)), "id")
    )
    monkeypatch.setattr(tables, "MAX_LOOKUP_BYTES", 10)
    assert "Broadcast" not in plan_of(
        session.range(9).join(tables.broadcast_if_small(lookup), "id")
    )


def test_scratch_path_requires_shared_checkpoint_dir(spark):
    assert scratch.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_copy_tables_round_trips_through_jdbc(spark, tmp_path):
    # Derby ships with Spark. Its in-memory mode runs in-process, so it needs no server or port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        spark,
        "jdbc:derby:memory:sales;create=true",
        {"customer": '"c_custkey"'},
        connections=3,
    )
    source = DataFolder(spark, sample_dir("sf0.001"))
    target = Warehouse(spark, str(tmp_path / "copy"))

    export_report = copy_tables(source, database, ["nation", "playlists", "customer"])
    assert collect_sorted_rows(
        export_report, "copy_order", "outcome", "copied_rows"
    ) == [
        (1, "copied", 25),
        (2, "failed", 0),
        (3, "copied", 150),
    ]
    assert (
        database.read("customer").select(spark_partition_id()).distinct().count() == 3
    )

    assert (
        collect_sorted_rows(
            copy_tables(database, target, ["nation", "customer"]), "outcome"
        )
        == [("copied",)] * 2
    )
    assert_same_rows(target.read("customer"), source.read("customer"))
    assert database.append("nation", source.read("nation")).count() == 50
