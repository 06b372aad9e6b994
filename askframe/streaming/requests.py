"""Structured Streaming jobs over the agent's request log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from askframe.agent.domains import get_domain_policies, join_domain_by_reply
from askframe.agent.screening import screen
from askframe.operators.frames import explode_numbered
from askframe.sources.layout import merge_small_writes, upsert
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Draft, Warehouse
from askframe.streaming.batches import (
    TriggerOptions,
    apply_batches,
    deduplicate_batch,
    with_dedup_key,
    read_table_stream,
    with_running_counts,
)

AUDITED_STATEMENTS = "audited_statements"
THREAD_HISTORY = "thread_history"

# Message fields, listed in the order used to sort messages within a thread.
_MESSAGE_FIELDS = {
    "asked_micros": "bigint",
    "request_id": "bigint",
    "is_reply": "boolean",
    "text": "string",
}


def stream_sql_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Clean and screen the SQL of incoming routed requests, write it partitioned by status, and return all audit rows."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        audit_requests(
            draft,
            deduplicate_batch(batch_df),
            read_table(spark, data_dir, "agent_domains"),
        )

    warehouse = Warehouse(spark, target)
    requests = read_table_stream(spark, data_dir, "agent_requests", trigger).select(
        "request_id", "route_reply", "sql_replies"
    )
    apply_batches(
        with_running_counts(with_dedup_key(requests, "request_id")),
        warehouse,
        AUDITED_STATEMENTS,
        process_batch,
        trigger,
    )
    return warehouse.read(AUDITED_STATEMENTS).drop("error")


def audit_requests(draft: Draft, new_requests: DataFrame, domains: DataFrame) -> None:
    """Screen each SQL statement in the new requests and append the results to the audit table."""
    routed = join_domain_by_reply(
        new_requests, "route_reply", get_domain_policies(domains), "inner"
    )
    screened = screen(
        explode_numbered(routed, "sql_replies", "attempt", "reply"), "reply"
    )
    audit_df = screened.select(
        "request_id",
        "attempt",
        "domain_name",
        "statement",
        "status",
        "effective_limit",
        "error",
    )
    draft.append(AUDITED_STATEMENTS, audit_df, partition_by=["status"])
    merge_small_writes(draft, AUDITED_STATEMENTS)


def stream_thread_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    trigger: TriggerOptions = TriggerOptions(),
    max_messages: int = 6,
    ttl: timedelta | None = None,
) -> DataFrame:
    """Keep each thread's latest messages by event time, regardless of arrival order, and return them oldest first.

    Messages live in Spark's state store, and each micro-batch upserts its changed threads into ``thread_history``.
    Threads expire and late requests are dropped only if ``ttl`` is set and they lag the latest event time by more than it.
    """

    def process_batch(draft: Draft, threads: DataFrame) -> None:
        upsert(
            draft,
            THREAD_HISTORY,
            threads.withColumn("revision", lit(draft.number)),
            ["thread_id"],
            "revision",
        )

    warehouse = Warehouse(spark, target)
    messages = _extract_messages(
        read_table_stream(spark, data_dir, "agent_requests", trigger)
    )
    apply_batches(
        _update_thread_state(messages, max_messages, ttl),
        warehouse,
        THREAD_HISTORY,
        process_batch,
        trigger,
    )
    history = explode_numbered(
        warehouse.read(THREAD_HISTORY), "messages", "position", "message"
    )
    role = when(col("message.is_reply"), "assistant").otherwise("user").alias("role")
    return history.select(
        "thread_id", "position", "message.request_id", role, "message.text"
    )


def _extract_messages(requests: DataFrame) -> DataFrame:
    question_and_reply = stack(
        lit(2), lit(False), "question", lit(True), "answer_reply"
    )
    messages = requests.select(
        "thread_id", unix_micros("asked_at"), "request_id", question_and_reply
    )
    return messages.toDF("thread_id", *_MESSAGE_FIELDS).dropna()


def _update_thread_state(
    messages: DataFrame, max_messages: int, ttl: timedelta | None
) -> DataFrame:
    """Return a stream of the threads updated in each micro-batch, with their current ``messages``."""
    fields = list(_MESSAGE_FIELDS)

    def prefilter_latest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep only each thread's latest messages per batch before the shuffle, so a hot key cannot overload a task."""
        for batch in batches:
            yield batch.drop_duplicates(fields[:-1]).sort_values(fields[:-1]).groupby(
                "thread_id"
            ).tail(max_messages)

    def update_state(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = (
            [] if state.hasTimedOut or not state.exists else json.loads(state.get[0])
        )
        for batch in batches:
            latest = sorted(
                {*map(tuple, latest), *zip(*(batch[name].tolist() for name in fields))}
            )[-max_messages:]
        if latest:
            state.update((json.dumps(latest),))
            if ttl:
                state.setTimeoutTimestamp(
                    max(latest[-1][0] // 1000, state.getCurrentWatermarkMs() + 1)
                )
        else:
            state.remove()
        yield pd.DataFrame(
            {
                "thread_id": key,
                "messages": [
                    json.dumps([dict(zip(fields, message)) for message in latest])
                ],
            }
        )

    trimmed = messages.mapInPandas(prefilter_latest, messages.schema)
    timeout = GroupStateTimeout.NoTimeout
    if ttl:
        timestamped = trimmed.withColumn("asked_at", timestamp_micros("asked_micros"))
        trimmed = timestamped.withWatermark(
            "asked_at", f"{ttl // timedelta(seconds=1)} seconds"
        )
        timeout = GroupStateTimeout.EventTimeTimeout
    threads = trimmed.groupBy("thread_id").applyInPandasWithState(
        update_state,
        "thread_id string, messages string",
        "latest string",
        "update",
        timeout,
    )
    message_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MESSAGE_FIELDS.items()
    )
    return threads.withColumn(
        "messages", from_json("messages", f"array<struct<{message_schema}>>")
    )
