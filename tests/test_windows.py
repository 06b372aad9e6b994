import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from askframe.agent.conversations import followup_context, number_turns
from askframe.jobs import load_equivalent_sql
from askframe.operators import windows
from askframe.operators.windows import (
    SplitWindow,
    add_moving_totals,
    nulls_last,
    number_rows,
)
from askframe.plans.banking.reports import running_totals
from askframe.plans.rental.maintenance import renumber_films
from askframe.plans.sales.reports import pending_orders
from askframe.plans.staff.reports import pending_time_off, top_earners
from askframe.plans.stock.reports import reorder_list
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


@pytest.mark.parametrize("block_rows", [1, 7, 60, 10_000])
def test_split_window_matches_reference_implementation(spark, monkeypatch, block_rows):
    monkeypatch.setattr(windows, "shuffle_width", lambda _: 1000)
    rng = random.Random(block_rows)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 9)]), n, rng.choice([None, None, n]))
        for n in range(500)
    ]
    df = make_df(spark, rows, "g string, n int, v int")
    value = col("v")

    expected = []
    for group_key, group_rows in itertools.groupby(
        sorted(rows, key=lambda row: (row[0] or "", row[1])), lambda row: row[0]
    ):
        group_rows, seen = list(group_rows), []
        for _, n, v in group_rows:
            previous_values = (seen[::-1] + [None] * 3)[:3]
            seen += [] if v is None else [v]
            expected.append(
                (
                    group_key,
                    n,
                    v,
                    sum(seen),
                    sum(group_row[2] or 0 for group_row in group_rows),
                    previous_values,
                )
            )

    window = SplitWindow(df, "g", ["n"], block_rows)
    assert (window.cut_count > 0) == (block_rows < 500)
    assert (
        collect_sorted_rows(
            window.apply(
                df, {"so_far": value}, {"whole": value}, {"earlier": (value, 3)}
            )
        )
        == expected
    )
    assert collect_sorted_rows(window.apply(df, previous={"earlier": (value, 3)})) == [
        (*row[:3], row[5]) for row in expected
    ]


def test_block_boundaries_from_different_data_do_not_affect_results(spark):
    boundary_source_df = spark.range(400, 900)
    numbered_df = SplitWindow(boundary_source_df, None, ["id"], 10).apply(
        spark.range(0, 1000, 3), running={"n": lit(1)}
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, n) for n, value in enumerate(range(0, 1000, 3), 1)
    ]


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(90_000).withColumn(
        "g", when(col("id") < 80_000, 0).otherwise(col("id"))
    )
    numbered_df = SplitWindow(skewed_df, "g", ["id"], 100).apply(
        skewed_df, running={"n": lit(1)}
    )
    partition_sizes = Counter(
        row.task
        for row in numbered_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 30_000


def test_moving_totals_avoids_skew_when_short_burst_expires_from_window(
    spark, monkeypatch
):
    monkeypatch.setattr(windows, "MIN_BLOCK_ROWS", 100)
    block_sizes = []
    original_apply = SplitWindow.apply

    def spy_apply(window, rows, **kwargs):
        result_df = original_apply(window, rows, **kwargs)
        block_sizes.extend(
            row["count"] for row in result_df.groupBy("_block").count().collect()
        )
        return result_df

    monkeypatch.setattr(SplitWindow, "apply", spy_apply)
    burst_df = spark.range(20_000).selectExpr(
        "'A' AS account", "timestamp_seconds(id) AS at", "id", "1 AS amount"
    )
    totals_df = add_moving_totals(
        burst_df, "account", "at", "id", "amount", last_rows=1, span=timedelta(weeks=1)
    )
    assert totals_df.filter("span_total = id + 1").count() == 20_000
    assert max(block_sizes) < sum(block_sizes) / 8


def test_number_rows_supports_nulls_last(spark):
    df = make_df(spark, [(None, 1), (5, 2), (3, 3), (5, 0)], "due int, id int")
    numbered_df = number_rows(df, [*nulls_last("due"), -col("id")])
    assert collect_sorted_rows(numbered_df, "position", "id") == [
        (1, 3),
        (2, 2),
        (3, 0),
        (4, 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        running_totals,
        followup_context,
        number_turns,
        pending_orders,
        pending_time_off,
        top_earners,
        reorder_list,
        renumber_films,
    ],
)
def test_jobs_match_equivalent_sql_when_groups_are_split(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(windows, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(windows, "shuffle_width", lambda _: 60)
    monkeypatch.setattr(windows, "_SAMPLES_PER_BLOCK", 2)
    assert_same_rows(
        job(spark, awkward_dir), run_sql(load_equivalent_sql(job), awkward_dir)
    )


def test_rolling_week_totals_span_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(windows, "MIN_BLOCK_ROWS", 5)
    monkeypatch.setattr(windows, "shuffle_width", lambda _: 400)
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        running_totals(spark, data_dir),
        run_sql(load_equivalent_sql(running_totals), data_dir),
    )
