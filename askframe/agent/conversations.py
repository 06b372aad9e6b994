"""Build model context from message history. Rows are deduplicated, and no single task has to hold an entire thread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    left,
    lit,
    reverse,
    sha2,
    unhex,
)

from askframe.functions.text import fill_template
from askframe.operators.ranking import top_per_group
from askframe.operators.windows import SplitWindow
from askframe.sources.tables import read_table

THREAD_SORT_COLUMNS = ("turn", "role", "text")
CONTEXT_MESSAGES = 4
CONTEXT_WIDTH = 500


def format_context_line(
    role: Column, text: Column, width: int = CONTEXT_WIDTH
) -> Column:
    """Format a message as a newline-terminated '- role: text' prompt line, truncating the text to ``width``."""
    fields = {"role": coalesce(role, lit("unknown")), "text": left(text, lit(width))}
    return fill_template("- {role}: {text}\n", fields)


def _read_non_system_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversations").filter(
        ~col("role").eqNullSafe("system")
    )


def _is_question() -> Column:
    return col("role").eqNullSafe("user")


def recent_history(spark: SparkSession, data_dir: str, keep: int = 6) -> DataFrame:
    """Return the last ``keep`` non-system messages in each thread, numbered oldest first."""
    newest_first = [desc(column) for column in THREAD_SORT_COLUMNS]
    recent = top_per_group(
        _read_non_system_messages(spark, data_dir).distinct(),
        ["conv_id"],
        newest_first,
        keep,
        "age",
    )
    position = F.max("age").over(Window.partitionBy("conv_id")) - col("age") + 1
    return recent.select("conv_id", position.alias("position"), *THREAD_SORT_COLUMNS)


def followup_context(
    spark: SparkSession,
    data_dir: str,
    messages: int = CONTEXT_MESSAGES,
    width: int = CONTEXT_WIDTH,
) -> DataFrame:
    """Concatenate the messages preceding each user message into a context string for interpreting follow-ups."""
    conversations = _read_non_system_messages(spark, data_dir)
    windowed = SplitWindow(conversations, "conv_id", THREAD_SORT_COLUMNS).apply(
        conversations.distinct(),
        running={"question_no": _is_question().cast("int")},
        previous={
            "lines": (format_context_line(col("role"), col("text"), width), messages)
        },
    )
    context = array_join(reverse("lines"), "").alias("context")
    return windowed.filter(_is_question()).select(
        "conv_id", col("question_no").cast("int"), "turn", context
    )


def number_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the messages and exchanges in each thread.

    Each user message starts a new exchange. Messages before the first user message belong to exchange 0.
    """
    # The text is only needed to distinguish messages, so shuffle its hash instead.
    messages = read_table(spark, data_dir, "conversations").withColumn(
        "text", unhex(sha2("text", 256))
    )
    counters = {"message_no": lit(1), "exchange_no": _is_question().cast("int")}
    numbered = SplitWindow(messages, "conv_id", THREAD_SORT_COLUMNS).apply(
        messages.distinct(), running=counters
    )
    return numbered.select(
        "conv_id",
        col("message_no").cast("int"),
        "turn",
        "role",
        col("exchange_no").cast("int"),
    )
