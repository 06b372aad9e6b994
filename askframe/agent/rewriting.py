"""Rewrite follow-ups as standalone questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif

from askframe.agent.domains import join_domain_columns, join_domain_by_reply
from askframe.agent.followups import (
    is_followup,
    thread_window,
    with_history,
    with_topic,
)
from askframe.agent.models import Model, ask_once
from askframe.agent.offline import OfflineModel
from askframe.agent.prompts import Prompts
from askframe.agent.routing import read_logged_questions
from askframe.functions.text import strip
from askframe.operators.windows import SplitWindow
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse


def rewrite(
    routed: DataFrame,
    window: SplitWindow,
    domains: DataFrame,
    model: Model,
    warehouse: Warehouse,
    prompts: Prompts = Prompts(),
) -> DataFrame:
    """Return the requests that have a domain, adding ``is_followup`` and ``rewritten_question``.

    The model receives the ``history`` and the domain description. If the call fails or the reply is empty, the
    original question is used.
    """
    descriptions = domains.select(
        "domain_name", col("description").alias("domain_description")
    )
    calls = join_domain_columns(
        with_topic(routed.filter(isnotnull("domain_name")), window), descriptions
    )
    calls = calls.withColumn("prompt", prompts.fill("rewrite"))
    replies = routed.join(
        ask_once(warehouse, "rewrite_replies", model, "rewrite", calls), "request_id"
    )
    rewritten = coalesce(nullif(strip("reply"), lit("")), "question").alias(
        "rewritten_question"
    )
    return replies.select(
        *routed.columns, is_followup(col("question")).alias("is_followup"), rewritten
    )


def rewrite_followups(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rewrite every routed question in the log as a standalone question, using ``OfflineModel`` by default."""
    domains = read_table(spark, data_dir, "agent_domains")
    window = thread_window(read_table(spark, data_dir, "agent_requests"))
    requests = with_history(
        read_logged_questions(spark, data_dir, "route_reply", "answer_reply"), window
    )
    routed = join_domain_by_reply(
        requests, "route_reply", domains.select("domain_name")
    )
    routed = routed.drop("route_reply", "answer_reply")
    rewritten = rewrite(
        routed,
        window,
        domains,
        model or OfflineModel(domains),
        Warehouse(spark, target),
    )
    return rewritten.select(
        "request_id",
        "thread_id",
        "domain_name",
        "question",
        "is_followup",
        "rewritten_question",
    )
