"""Streaming jobs for bank transactions and fraud alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    now,
    struct,
    unix_micros,
    when,
    year,
)

from askframe.functions.numbers import zero_if_null, total
from askframe.operators.constraints import null_columns_message
from askframe.operators.frames import union_all
from askframe.sources.layout import repartition_for_write, merge_small_writes
from askframe.sources.scratch import brief_snapshot
from askframe.sources.tables import read_table
from askframe.sources.warehouse import (
    REJECT_REASON_COLUMN,
    Draft,
    Warehouse,
    rejects_table_name,
)
from askframe.streaming.batches import (
    TriggerOptions,
    apply_batches,
    deduplicate_batch,
    with_dedup_key,
    read_table_stream,
    with_running_counts,
)

TRANSACTIONS = "transactions"
DAILY_TOTALS = "daily_totals"

PENDING_ALERTS = "held_alerts"
ALERT_MATCHES = "alert_matches"


def stream_transaction_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Deduplicate incoming transactions, append them to ``transactions`` and return ``daily_totals`` by type."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        append_transactions(draft, deduplicate_batch(batch))

    warehouse = Warehouse(spark, target)
    keyed_stream = with_dedup_key(
        read_table_stream(spark, data_dir, "bank_transactions", options),
        "transaction_id",
    )
    apply_batches(
        with_running_counts(keyed_stream),
        warehouse,
        TRANSACTIONS,
        process_batch,
        options,
    )
    return warehouse.read(DAILY_TOTALS)


def append_transactions(draft: Draft, new_transactions: DataFrame) -> None:
    """Append new transactions, partitioned by month, and update the daily totals for their transaction dates."""
    df = new_transactions.withColumn(
        "month",
        zero_if_null(year("transaction_date") * 100 + month("transaction_date")),
    )
    checked_df = df.withColumn(
        REJECT_REASON_COLUMN,
        null_columns_message(["transaction_date", "transaction_type", "amount"]),
    )
    valid_df = draft.append_checked(
        TRANSACTIONS, repartition_for_write(checked_df, ["month"]), ["month"]
    )

    group_columns = ["transaction_date", "transaction_type"]
    amounts = valid_df.select(
        *group_columns,
        lit(1).alias("transaction_count"),
        col("amount").alias("net_amount"),
    )
    aggregates = [
        F.sum("transaction_count").alias("transaction_count"),
        total("net_amount").alias("net_amount"),
    ]
    totals = amounts.groupBy(*group_columns).agg(*aggregates)
    if DAILY_TOTALS in draft:
        totals = (
            totals.unionByName(draft.read(DAILY_TOTALS))
            .groupBy(*group_columns)
            .agg(*aggregates)
        )
    draft.replace(DAILY_TOTALS, totals)
    for table in (TRANSACTIONS, rejects_table_name(TRANSACTIONS)):
        merge_small_writes(draft, table)


def stream_alert_matches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    options: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Join incoming alerts to their transactions, regardless of arrival order, and return all ``alert_matches``.

    The state store has one key per distinct alert, for deduplication, and one per transaction ID, which holds the
    transaction, the number of alert lookups for it and the time of the first lookup. Each batch therefore contains every
    known transaction it references, and can identify which of its new transactions have pending alerts.
    """
    alerts = read_table_stream(spark, data_dir, "fraud_alerts", options).filter(
        isnotnull("transaction_id")
    )
    transactions = read_table_stream(spark, data_dir, "bank_transactions", options)
    events = union_all(
        [
            alerts.select(
                "transaction_id", explode(array(struct("*"), lit(None))).alias("alert")
            ),
            transactions.select(
                "transaction_id", struct("account_id", "amount").alias("transaction")
            ),
        ]
    )
    key = struct("transaction_id", "alert")
    is_lookup = isnull("alert") & isnull("transaction")
    keyed_stream = events.withColumns(
        {"key": key, "row": when(~is_lookup, key), "asked_at": when(is_lookup, now())}
    )
    aggregates = [
        F.max("transaction").alias("transaction"),
        count("asked_at").alias("asks"),
    ]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with brief_snapshot(batch) as snapshot_df:
            _match_alerts(
                draft, snapshot_df, read_table(spark, data_dir, "bank_accounts")
            )

    warehouse = Warehouse(spark, target)
    stateful_stream = with_running_counts(
        keyed_stream, *aggregates, F.min("asked_at").alias("asked_since")
    )
    apply_batches(stateful_stream, warehouse, ALERT_MATCHES, process_batch, options)
    return warehouse.read(ALERT_MATCHES)


def unmatched_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts whose transaction has not arrived yet."""
    version = warehouse.version()
    pending_alerts = version.read(PENDING_ALERTS).drop("asked_since")
    return pending_alerts.join(
        version.read(ALERT_MATCHES), "transaction_id", "anti"
    ).select(*pending_alerts.columns)


def _match_alerts(draft: Draft, batch: DataFrame, accounts: DataFrame) -> None:
    """Append matches for new and pending alerts whose transaction has arrived; store unmatched new alerts as pending."""
    new_events = deduplicate_batch(batch)
    states = batch.filter("so_far IS NOT NULL AND key.alert IS NULL").select(
        "key.transaction_id", "*"
    )
    known_transactions = states.filter(isnotnull("transaction")).select(
        "transaction_id", "transaction.*"
    )
    new_alerts = candidate_alerts = new_events.filter(isnotnull("alert")).select(
        "alert.*"
    )
    if PENDING_ALERTS in draft:
        batch_lookup_counts = (
            batch.filter(isnotnull("row.alert")).groupBy("row.transaction_id").count()
        )
        new_transactions = states.join(
            new_events.filter(isnull("alert")), "transaction_id", "semi"
        )
        late_transactions = new_transactions.join(
            batch_lookup_counts, "transaction_id", "left"
        ).filter(col("asks") > zero_if_null("count"))
        candidate_alerts = new_alerts.unionByName(
            _read_pending_alerts(draft, late_transactions).drop("asked_since")
        )

    matches = candidate_alerts.join(known_transactions, "transaction_id").join(
        accounts, "account_id", "left"
    )
    alert_columns = ["alert_id", "alert_timestamp", "severity", "status"]
    draft.append(
        ALERT_MATCHES,
        matches.select(
            *alert_columns, "transaction_id", "account_id", "amount", "customer_id"
        ),
    )
    first_lookup_micros = unix_micros("asked_since").alias("asked_since")
    missing_transactions = states.filter(isnull("transaction")).select(
        "transaction_id", first_lookup_micros
    )
    draft.append(
        PENDING_ALERTS,
        repartition_for_write(
            new_alerts.join(missing_transactions, "transaction_id"), []
        ),
    )
    for table in (ALERT_MATCHES, PENDING_ALERTS):
        merge_small_writes(draft, table)


def _read_pending_alerts(draft: Draft, transactions: DataFrame) -> DataFrame:
    """Read the pending alerts for ``transactions``, skipping files that predate their earliest lookup."""
    first_lookup_micros = transactions.agg(unix_micros(F.min("asked_since"))).first()[0]
    return (
        draft.read(PENDING_ALERTS)
        .filter(col("asked_since") >= first_lookup_micros)
        .join(transactions, "transaction_id", "semi")
    )
