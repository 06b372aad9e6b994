"""Thread context for questions, and rule-based detection and expansion of English follow-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    reverse,
    rtrim,
    struct,
    when,
)

from askframe.agent.conversations import CONTEXT_MESSAGES, format_context_line
from askframe.functions.text import squeeze
from askframe.operators.windows import SplitWindow

_REPEAT_PATTERN = r"(?:the )?same(?: again| thing)?|again"
_CONNECTIVE_PATTERN = r"and|also|now|then|but|what about|how about"
_PRONOUN_PATTERN = r"that|those|these|them"
_MONTH_PATTERN = "january|february|march|april|may|june|july|august|september|october|november|december"
_PERIOD_PATTERN = (
    r"(?i)\b(?:today|yesterday|(?:this|last) (?:week|month|quarter|year)|in the (?:past|last) \d+ \w+"
    rf"|(?:in|since) (?:q[1-4]|\d{{4}}|{_MONTH_PATTERN}))\b"
)


def thread_window(requests: DataFrame) -> SplitWindow:
    return SplitWindow(requests, "thread_id", ["asked_at", "request_id"])


def with_earlier_messages(
    requests: DataFrame, window: SplitWindow, messages: Sequence[Column], n: int
) -> DataFrame:
    """Add a ``history`` array of the last ``n`` non-null ``messages`` from earlier in the thread, oldest first."""
    windowed = window.apply(
        requests, previous={"history": (array(*reversed(messages)), n)}
    )
    newest_first = array_compact(flatten(array_compact("history")))
    return windowed.withColumn("history", reverse(F.slice(newest_first, 1, n)))


def with_history(requests: DataFrame, window: SplitWindow) -> DataFrame:
    """Add a ``history`` string with the thread's most recent questions and logged answers before each request."""
    lines = [format_context_line(lit("user"), col("question"))]
    if "answer_reply" in requests.columns:
        lines.append(
            when(
                isnotnull("answer_reply"),
                format_context_line(lit("assistant"), col("answer_reply")),
            )
        )
    requests_with_history = with_earlier_messages(
        requests, window, lines, CONTEXT_MESSAGES
    )
    return requests_with_history.withColumn("history", array_join("history", ""))


def with_followup_depth(requests: DataFrame, window: SplitWindow) -> DataFrame:
    """Add ``depth``: the row offset from the thread's last standalone request if ``is_followup``, otherwise 0."""
    is_standalone = ~col("is_followup").eqNullSafe(True)
    numbered = window.apply(requests, running={"_number": lit(1)})
    anchored = window.apply(
        numbered, previous={"_anchor": (when(is_standalone, col("_number")), 1)}
    )
    depth = when(is_standalone, 0).otherwise(
        col("_number") - coalesce(col("_anchor")[0], lit(1))
    )
    return anchored.select(*requests.columns, depth.alias("depth"))


def with_topic(routed: DataFrame, window: SplitWindow) -> DataFrame:
    """Add ``is_followup`` and ``topic``, the latest same-domain standalone question in the thread's lookback window."""
    flagged = routed.withColumn("is_followup", is_followup(col("question")))
    standalone = when(~col("is_followup"), struct("domain_name", "question"))
    windowed = window.apply(flagged, previous={"topic": (standalone, CONTEXT_MESSAGES)})
    same_domain = F.filter(
        "topic", lambda candidate: candidate.domain_name == col("domain_name")
    )
    return windowed.withColumn("topic", get(same_domain, 0)["question"])


def is_followup(question: Column) -> Column:
    """Detect follow-up questions by a leading continuation phrase or a referring pronoun in the first few words."""
    prefixes = rf"{_REPEAT_PATTERN}|{_CONNECTIVE_PATTERN}|only|just|why so|why is (?:it|this)|(?:\S+ ){{1,2}}(?:{_PRONOUN_PATTERN})"
    return squeeze(question).rlike(rf"(?i)\A(?:(?:{prefixes})\b|why\W*\z)")


def expand_followup(followup: Column, topic: Column) -> Column:
    """Merge a follow-up and its topic into one question. A time period in the follow-up overrides the topic's."""
    filler_pattern = rf"(?i)\A(?:(?:{_REPEAT_PATTERN}|{_CONNECTIVE_PATTERN})\b\W*+)++| (?:{_PRONOUN_PATTERN})\b"
    cleaned_followup = regexp_replace(squeeze(followup), filler_pattern, "")
    subject = when(
        followup.rlike(_PERIOD_PATTERN), regexp_replace(topic, _PERIOD_PATTERN, "")
    ).otherwise(topic)
    subject = rtrim(
        regexp_replace(squeeze(subject), r"(?i)\bplease\W*\z", ""), lit(" ,.?!")
    )
    return concat_ws(", ", subject, nullif(cleaned_followup, lit("")))
