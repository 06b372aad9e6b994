"""End-to-end pipeline from a table of questions to a table of answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from askframe.agent.data_sources import DataSources, Routines, folder_tables
from askframe.agent.domains import domain_menu
from askframe.agent.executing import STATEMENTS_AT_ONCE
from askframe.agent.followups import thread_window, with_followup_depth, with_history
from askframe.agent.history import with_statement_history
from askframe.agent.models import WANTS_CHART, Model, ask_once
from askframe.agent.offline import OfflineModel
from askframe.agent.prompts import Prompts
from askframe.agent.querying import Querier
from askframe.agent.resolving import off_topic
from askframe.agent.responses import respond
from askframe.agent.rewriting import rewrite
from askframe.agent.routing import read_logged_questions, route
from askframe.functions.code_text import plotting_code
from askframe.functions.text import fill_template
from askframe.operators.frames import union_all
from askframe.plans.campus.model import TABLES as CAMPUS_TABLES
from askframe.plans.quality.profiles import BANK_TABLES
from askframe.plans.rental.routines import RENTAL_ROUTINES
from askframe.sources.layout import hash_bucket
from askframe.sources.scratch import snapshot
from askframe.sources.tables import literal_table, read_table
from askframe.sources.warehouse import Warehouse

ANSWERS = "answers"

# Tables that belong to a domain but are not declared in its configuration.
UNDECLARED_DOMAIN_TABLES = {
    "banking": BANK_TABLES,
    "film_rental": ("rentals",),
    "campus": tuple(CAMPUS_TABLES),
}
DOMAIN_ROUTINES = {"film_rental": RENTAL_ROUTINES}

_CHART_REQUEST_PATTERN = (
    r"(?i)\b(?:chart|plot|graph|draw|pie|histogram|diagram|visuali[sz]\w+)s?\b"
)
_OUTCOME_SCHEMA = """
    request_id bigint, outcome string, attempts int, statement string, row_count bigint, column_names array<string>,
    result_path string, chart_code string, response string, confidence double, error string"""


def answer(
    questions: DataFrame,
    sources: DataSources,
    model: Model,
    warehouse: Warehouse,
    prompts: Prompts = Prompts(),
    statements_at_once: int = STATEMENTS_AT_ONCE,
    followups_wait: bool = True,
) -> DataFrame:
    """Answer questions (``request_id``, ``thread_id``, ``asked_at``, ``question``) and publish the ``answers`` table.

    The output has one row per request. Its ``outcome`` is 'answered', or identifies the failed stage alongside an
    ``error``: 'out_of_scope' (routing), 'rejected' or 'unanswered' (SQL generation; the latter means no reply),
    'failed' (execution) or 'bad_reply' (final response). Model replies and query results are persisted as they
    arrive, so a rerun resumes where the previous run stopped.

    Follow-ups are processed after the questions they depend on, so the model sees the earlier SQL and answers. This
    takes one pass per question in the longest follow-up chain. If ``followups_wait`` is false, a single pass is used.
    """
    questions = snapshot(questions)
    window = thread_window(questions)
    routed = snapshot(
        route(
            with_history(questions, window), sources.domains, model, warehouse, prompts
        )
    )
    rewritten = rewrite(routed, window, sources.domains, model, warehouse, prompts)
    requests = routed.join(
        rewritten.select("request_id", "is_followup", "rewritten_question"),
        "request_id",
        "left",
    )
    requests = (
        with_followup_depth(requests, window)
        if followups_wait
        else requests.withColumn("depth", lit(0))
    )
    requests = snapshot(requests.drop("history"))

    querier = Querier(sources, model, warehouse, prompts, statements_at_once)
    staging = Warehouse(warehouse.spark)
    outcomes = staging.replace(
        ANSWERS, literal_table(warehouse.spark, [], _OUTCOME_SCHEMA)
    )
    previous_answers = (
        warehouse.read(ANSWERS) if ANSWERS in warehouse.version() else outcomes
    )
    for depth in range((requests.agg(F.max("depth")).first()[0] or 0) + 1):
        latest_answers = union_all(
            [outcomes, previous_answers.join(outcomes, "request_id", "anti")]
        )
        exchanges = requests.join(
            latest_answers.select("request_id", "statement", "response"),
            "request_id",
            "left",
        )
        batch = with_statement_history(exchanges, window).filter(
            (col("depth") == depth) & isnotnull("domain_name")
        )
        batch = snapshot(
            batch.withColumn("question", col("rewritten_question")).select(
                *routed.columns
            )
        )
        with staging.publish() as draft:
            draft.append(
                ANSWERS,
                _answer_routed_requests(batch, querier).select(*outcomes.columns),
            )
        outcomes = draft.read(ANSWERS)

    out_of_scope_response = fill_template(
        prompts.out_of_scope, {"domain_menu": domain_menu(sources.domains)}
    )
    outcomes = union_all(
        [outcomes, off_topic(routed).withColumn("response", out_of_scope_response)]
    )
    request_details = requests.select(
        "request_id", "thread_id", "question", "domain_name", "rewritten_question"
    )
    return warehouse.replace(ANSWERS, request_details.join(outcomes, "request_id"))


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    target: str | None = None,
    tables_of: Mapping[str, Sequence[str]] = UNDECLARED_DOMAIN_TABLES,
    statements_at_once: int = STATEMENTS_AT_ONCE,
    shard: int = 0,
    shards: int = 1,
    routines_of: Routines = DOMAIN_ROUTINES,
) -> DataFrame:
    """Answer every logged question end to end: route, rewrite, generate and repair SQL, execute, chart and respond.

    Without a ``model``, only questions matching a domain's few-shot examples can be answered; see ``OfflineModel``.
    A domain can read its declared tables and those in ``tables_of``. Each statement triggers a Spark action, so
    large logs should be sharded by thread: run ``shards`` applications, each with its own ``shard`` and ``target``.
    """
    if not 0 <= shard < shards:
        raise ValueError("shard must be at least 0 and less than shards")
    domains = read_table(spark, data_dir, "agent_domains")
    questions = read_logged_questions(
        spark, data_dir, "route_reply", "chart_reply", "answer_reply"
    )
    answers = answer(
        questions.filter(hash_bucket("thread_id", shards) == shard),
        DataSources.as_declared(
            domains, folder_tables(spark, data_dir), tables_of, routines_of
        ),
        model or OfflineModel(domains),
        Warehouse(spark, target),
        statements_at_once=statements_at_once,
        followups_wait=model is not None,
    )
    return answers.drop("result_path")


def _answer_routed_requests(requests: DataFrame, querier: Querier) -> DataFrame:
    model = querier.model
    warehouse = querier.warehouse
    prompts = querier.prompts
    query_results = querier.query(requests)
    succeeded = requests.join(
        query_results.filter(col("outcome") == "ok").drop("domain_name"), "request_id"
    )
    replies = respond(
        succeeded, model, warehouse, prompts.fill("answer"), journal="result_replies"
    )

    needs_chart = coalesce(
        WANTS_CHART, col("question").rlike(_CHART_REQUEST_PATTERN)
    ) & (col("row_count") > 0)
    chart_calls = succeeded.filter(needs_chart).withColumn(
        "prompt", prompts.fill("chart")
    )
    charts = ask_once(warehouse, "chart_replies", model, "chart", chart_calls)
    charts = charts.select(
        "request_id", plotting_code(col("reply"))["code"].alias("chart_code")
    )

    outcome = (
        when(isnotnull("reply_error"), "bad_reply")
        .when(col("outcome") == "ok", "answered")
        .when(col("outcome") == "unfinished", "unanswered")
        .otherwise(col("outcome"))
    )
    answers = query_results.join(
        replies.withColumnRenamed("error", "reply_error"), "request_id", "left"
    )
    return answers.join(charts, "request_id", "left").withColumns(
        {"outcome": outcome, "error": coalesce("error", "reply_error")}
    )
