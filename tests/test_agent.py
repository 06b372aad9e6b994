"""Agent tests. All questions, replies and SQL statements here are synthetic test data."""

import itertools
import json
import time
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from askframe.agent.answering import answer_questions
from askframe.agent.learning import QuestionRouter, learn_question_router
from askframe.agent.rewriting import rewrite_followups
from askframe.functions.text import fill_template
from askframe.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    write_table,
)

START = datetime(2025, 3, 7, tzinfo=timezone.utc)


@pytest.fixture
def shop(tmp_path) -> Path:
    domains = [
        {
            "domain_name": "films",
            "description": "What is for rent",
            "source_kind": "relational",
            "max_rows": 2,
        },
        {
            "domain_name": "goods",
            "description": "What is for sale",
            "source_kind": "document",
        },
    ]
    write_table(tmp_path / "shop", "agent_domains", domains)
    write_table(
        tmp_path / "shop",
        "films",
        [{"film_id": n, "rental_rate": Decimal("1.50")} for n in range(5)],
    )
    return tmp_path / "shop"


def domain_with_examples(
    name: str, examples: list[tuple[str | None, str | None]], **overrides
) -> dict:
    return {
        "domain_name": name,
        "source_kind": "relational",
        "table_schemas": [{"table_name": "films"}],
        "examples": [
            {"question": question, "sql_query": sql} for question, sql in examples
        ],
        **overrides,
    }


def log_questions(folder: Path, questions: list, part: str = "log", **fields) -> None:
    rows = [
        {"question": entry} if isinstance(entry, str) else entry for entry in questions
    ]
    timestamps = (START + timedelta(minutes=n) for n in itertools.count())
    requests = [
        {
            "request_id": n,
            "thread_id": "t",
            "asked_at": next(timestamps),
            **fields,
            **row,
        }
        for n, row in enumerate(rows)
    ]
    write_table(folder, "agent_requests", requests, part)


def make_requests_df(spark, folder: Path, questions: list):
    log_questions(folder, questions)
    return read_table(spark, str(folder), "agent_requests").select(
        "request_id", "thread_id", "asked_at", "question"
    )


def test_union_of_shards_matches_unsharded_answers(spark):
    data_dir = sample_dir("sf0.001")
    answers_df = answer_questions(spark, data_dir, tables_of={})
    assert_same_rows(
        answers_df.select("request_id"),
        run_sql("SELECT DISTINCT request_id FROM agent_requests", data_dir),
    )
    first_df, second_df = (
        answer_questions(spark, data_dir, tables_of={}, shard=shard, shards=2)
        for shard in range(2)
    )
    assert not first_df.isEmpty() and not second_df.isEmpty()
    assert_same_rows(first_df.union(second_df), answers_df)


def test_followups_are_rewritten_with_topic_context(spark, shop):
    thread = [
        "Only the first 3",
        "How many rentals did we have last month?",
        {"question": "Which lamps are left?", "route_reply": "goods"},
        "Same again in Q2",
        {"question": "hello", "route_reply": None},
        "And " * 20_000 + "now split that by store",
    ]
    log_questions(shop, thread, route_reply="films")
    assert collect_sorted_rows(
        rewrite_followups(spark, str(shop)),
        "request_id",
        "is_followup",
        "rewritten_question",
    ) == [
        (0, True, "What is for rent: Only the first 3"),
        (1, False, "How many rentals did we have last month?"),
        (2, False, "Which lamps are left?"),
        (3, True, "How many rentals did we have, in Q2"),
        (5, True, "How many rentals did we have last month, split by store"),
    ]


def test_router_beats_majority_class_baseline_on_held_out_requests(
    spark, tmp_path, warehouse
):
    predictions_df = learn_question_router(spark, sample_dir("sf0.01"), warehouse.root)
    accuracy = warehouse.version().notes["router_accuracy"]
    assert accuracy["router"] > 0.8 and accuracy["commonest_label"] < 0.4
    assert (
        accuracy["router"]
        == predictions_df.filter("label = predicted_label").count()
        / predictions_df.count()
    )

    masked_requests: pa.Table = run_sql(
        "SELECT * REPLACE (if(asked_at < '2025-10-01', route_reply, NULL) AS route_reply) "
        "FROM agent_requests ORDER BY question",
        sample_dir("sf0.01"),
    )
    write_table(tmp_path, "agent_requests", masked_requests)
    write_table(
        tmp_path, "agent_domains", run_sql("FROM agent_domains", sample_dir("sf0.01"))
    )
    assert_same_rows(
        learn_question_router(spark, str(tmp_path)).drop("label"),
        predictions_df.drop("label"),
    )


@pytest.mark.parametrize(
    "examples, label", [([], "out_of_scope"), ([("any", "films")], "films")]
)
def test_router_predicts_with_empty_or_single_class_training_data(
    spark, warehouse, examples, label
):
    QuestionRouter.train(
        make_df(spark, examples, "question string, label string")
    ).save(warehouse)
    predictions_df = QuestionRouter.load(warehouse).predict(
        spark.range(1).select(lit("?").alias("question"))
    )
    assert collect_sorted_rows(predictions_df) == [("?", label)]
