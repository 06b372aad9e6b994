"""Build thread history from earlier questions, statements and answers, so follow-ups can reference previous SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from askframe.agent.followups import thread_window, with_earlier_messages
from askframe.agent.models import Model
from askframe.agent.resolving import (
    publish_statements,
    resolve_questions,
    write_statements,
)
from askframe.agent.responses import generate_responses
from askframe.agent.routing import QUESTION_COLUMNS, read_logged_questions
from askframe.operators.windows import SplitWindow
from askframe.session import map_concurrently
from askframe.sources.scratch import snapshot
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

HISTORY_MESSAGES = 6


def with_statement_history(exchanges: DataFrame, window: SplitWindow) -> DataFrame:
    """Add the thread's most recent messages before each question, untruncated and oldest first.

    Each request contributes its ``question`` and, if it has an accepted ``statement``, that statement and any
    ``response``. Adds the arrays ``kinds`` ('question', 'sql' or 'answer') and ``texts``, plus a ``history`` string
    for use in prompts.
    """
    texts = {"question": col("question"), "sql": col("statement")}
    texts["answer"] = when(isnotnull("statement"), col("response"))
    messages = [
        when(text.isNotNull(), struct(lit(kind).alias("kind"), text.alias("text")))
        for kind, text in texts.items()
    ]
    lines = transform(
        "history",
        lambda message: format_string("- %s: %s\n", message.kind, message.text),
    )
    return with_earlier_messages(
        exchanges, window, messages, HISTORY_MESSAGES
    ).withColumns(
        {
            "kinds": col("history.kind"),
            "texts": col("history.text"),
            "history": array_join(lines, ""),
        }
    )


def statement_history(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return up to six preceding messages (questions, accepted SQL and answers) for each routed question in the log.

    If a ``model`` is given, it regenerates each question's SQL using this history. The SQL is stored in ``statements``.
    """
    replay_jobs = [resolve_questions, generate_responses]
    resolved, responses = map_concurrently(
        spark, lambda job: job(spark, data_dir), replay_jobs
    )
    exchanges = (
        read_logged_questions(spark, data_dir)
        .join(resolved, "request_id")
        .join(responses, "request_id")
    )
    exchanges = snapshot(
        exchanges.select(*QUESTION_COLUMNS, "domain_name", "statement", "response")
    )
    routed = with_statement_history(exchanges, thread_window(exchanges)).filter(
        isnotnull("domain_name")
    )
    if model:
        routed = snapshot(routed)
        warehouse = Warehouse(spark, target)
        requests = routed.select(*QUESTION_COLUMNS, "domain_name", "history")
        domains = read_table(spark, data_dir, "agent_domains")
        publish_statements(
            write_statements(requests, domains, model, warehouse), warehouse
        )
    return routed.select("request_id", "thread_id", "kinds", "texts")
