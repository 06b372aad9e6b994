"""Route each question to the domain that contains the relevant data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from askframe.agent.domains import OUT_OF_SCOPE, domain_menu, join_domain_by_reply
from askframe.agent.models import LoggedModel, Model, ask_once
from askframe.agent.prompts import Prompts, with_any_history
from askframe.functions.text import fill_template
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

QUESTION_COLUMNS = ("request_id", "thread_id", "asked_at", "question")


def read_logged_questions(
    spark: SparkSession, data_dir: str, *reply_columns: str
) -> DataFrame:
    """Read deduplicated requests from the log, including the given reply columns for a ``LoggedModel`` to replay."""
    return (
        read_table(spark, data_dir, "agent_requests")
        .select(*QUESTION_COLUMNS, *reply_columns)
        .distinct()
    )


def route(
    questions: DataFrame,
    domains: DataFrame,
    model: Model,
    warehouse: Warehouse,
    prompts: Prompts = Prompts(),
) -> DataFrame:
    """Prompt the model with all domains and add the selected ``domain_name``, or null if the reply matches none.

    ``route_failure`` distinguishes failed model calls from out-of-scope questions.
    """
    questions = with_any_history(questions)
    prompt = fill_template(prompts.route, {"domain_menu": domain_menu(domains)})
    replies = ask_once(
        warehouse,
        "route_replies",
        model,
        "route",
        questions.withColumn("prompt", prompt),
    )
    routes = join_domain_by_reply(replies, "reply", domains.select("domain_name"))
    return questions.join(
        routes.selectExpr("request_id", "domain_name", "failure AS route_failure"),
        "request_id",
    )


def route_questions(
    spark: SparkSession,
    data_dir: str,
    model: Model = LoggedModel(),
    target: str | None = None,
) -> DataFrame:
    """Route every logged question to a domain, flagging unmatched questions with the error 'out_of_scope'."""
    questions = read_logged_questions(spark, data_dir, "route_reply")
    routed = route(
        questions,
        read_table(spark, data_dir, "agent_domains"),
        model,
        Warehouse(spark, target),
    )
    error = when(isnull("domain_name"), OUT_OF_SCOPE).alias("error")
    return routed.select("request_id", "thread_id", "domain_name", error)
