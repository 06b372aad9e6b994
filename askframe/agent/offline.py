"""Answer questions that match a domain's few-shot examples without calling a language model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from askframe.agent.domains import join_domain_columns
from askframe.agent.followups import expand_followup
from askframe.agent.models import LoggedModel, with_reply
from askframe.functions.text import fill_template, collate_case_insensitive, words
from askframe.operators.frames import compute_once


class OfflineModel(LoggedModel):
    """Replay logged routes and chart code, and use rules for the steps where logged replies would not apply.

    Follow-ups are merged with their topic, falling back to their domain. SQL is never generated or guessed, and
    logged SQL is never run because it is unvalidated. A question gets the SQL of a few-shot example with exactly the
    same words (ignoring case and accents), or no reply if none matches. The answer is the query result text.
    """

    def __init__(self, domains: DataFrame):
        self._domains = domains

    def ask(self, step: str, calls: DataFrame) -> DataFrame:
        handlers = {
            "rewrite": self._rewrite,
            "sql": self._worked_example,
            "answer": self._quote_result,
        }
        return handlers[step](calls) if step in handlers else super().ask(step, calls)

    def _rewrite(self, calls: DataFrame) -> DataFrame:
        question = col("question")
        subject = coalesce("domain_description", "domain_name")
        rewritten = (
            when(~col("is_followup"), question)
            .when(isnotnull("topic"), expand_followup(question, col("topic")))
            .otherwise(fill_template("{subject}: {question}", {"subject": subject}))
        )
        return with_reply(calls, rewritten)

    def _worked_example(self, calls: DataFrame) -> DataFrame:
        def normalize(question: Column) -> Column:
            return collate_case_insensitive(
                array_join(words(question), " "), ignore_accents=True
            )

        examples = transform(
            "examples",
            lambda example: example.withField("question", normalize(example.question)),
        )
        joined = join_domain_columns(
            calls, self._domains.select("domain_name", examples.alias("_examples"))
        )
        joined = compute_once(joined, "_wording", normalize(col("question")))
        matches = F.filter(
            "_examples",
            lambda ex: (ex.question == col("_wording")) & (ex.question != ""),
        )
        replies = with_reply(joined, try_element_at(matches, "attempt")["sql_query"])
        return replies.select(*calls.columns, "reply", "failure")

    def _quote_result(self, calls: DataFrame) -> DataFrame:
        response = when(col("row_count") == 0, "No rows were found.").otherwise(
            col("result_text")
        )
        return with_reply(calls, to_json(struct(response.alias("response"))))
