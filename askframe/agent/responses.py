"""Generate and parse the model's final responses: structured answers and plotting code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from askframe.agent.models import LoggedModel, Model, ask_once
from askframe.agent.routing import read_logged_questions
from askframe.functions.code_text import plotting_code
from askframe.functions.text import fill_template
from askframe.operators.constraints import get_first_violated_rule
from askframe.operators.documents import DOCUMENT, parse_documents
from askframe.operators.frames import compute_once
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

DIRECT_ANSWER_PROMPT = '{question}\nAnswer in JSON: {{"response": "...", "confidence": a number from 0 to 1}}'


def respond(
    requests: DataFrame,
    model: Model,
    warehouse: Warehouse,
    prompt: Column,
    journal: str = "answer_replies",
) -> DataFrame:
    """Return the model's ``response`` and ``confidence`` (default 1), or a validation ``error``, per ``request_id``.

    Errors ('no_reply', 'not_json', 'bad_response' or 'bad_confidence') are recorded per row and never fail the job.
    """
    calls = requests.withColumn("prompt", prompt)
    parsed_replies = parse_documents(
        ask_once(warehouse, journal, model, "answer", calls), "reply"
    )
    response = DOCUMENT["response"].typed("string")
    confidence = DOCUMENT["confidence"].typed_or_default("double", 1)
    rules = {
        "no_reply": isnotnull("reply"),
        "not_json": DOCUMENT.is_object(),
        "bad_response": response.isNotNull(),
        "bad_confidence": confidence.isNotNull() & confidence.between(0, 1),
    }
    return compute_once(parsed_replies, "error", get_first_violated_rule(rules)).select(
        "request_id",
        when(isnull("error"), response).alias("response"),
        when(isnull("error"), confidence).alias("confidence"),
        "error",
    )


def generate_responses(
    spark: SparkSession,
    data_dir: str,
    model: Model = LoggedModel(),
    target: str | None = None,
    template: str = DIRECT_ANSWER_PROMPT,
) -> DataFrame:
    """Generate and validate a structured reply to every logged question. Reruns only request missing replies."""
    questions = read_logged_questions(spark, data_dir, "answer_reply")
    return respond(questions, model, Warehouse(spark, target), fill_template(template))


def extract_chart_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plotting code from each logged chart reply, along with where in the reply it was found."""
    replies = (
        read_table(spark, data_dir, "agent_requests")
        .select("request_id", "chart_reply")
        .dropna()
        .distinct()
    )
    return compute_once(replies, "found", plotting_code(col("chart_reply"))).select(
        "request_id", "found.*"
    )
