"""Banking reports.

Transactions can be delivered more than once. Each report deduplicates after filtering rows and pruning columns
to minimize the data shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    lit,
    lower,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from askframe.functions import display
from askframe.functions.dates import in_period, utc_midnight, year_month
from askframe.functions.numbers import mean, money, safe_divide, total, sum_or_zero
from askframe.functions.text import full_name
from askframe.operators import charts
from askframe.operators.lateral import join_latest_before, add_range_totals
from askframe.operators.outer_joins import reconcile
from askframe.operators.profiling import percentile_estimates
from askframe.operators.ranking import first_per_group, paginate, top_k, top_per_group
from askframe.operators.windows import add_moving_totals
from askframe.sources.scratch import snapshot
from askframe.sources.tables import read_table
from askframe.sources.warehouse import Warehouse

REPORT_DAY = date(2025, 12, 15)


def _read_transactions(
    spark: SparkSession, data_dir: str, condition: Column, *columns: str
) -> DataFrame:
    """Read the ID and given columns of the transactions matching ``condition``, deduplicated."""
    filtered = read_table(spark, data_dir, "bank_transactions").filter(condition)
    return filtered.select("transaction_id", *columns).distinct()


def _read_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts").filter(
        col("account_status") == "Active"
    )


def _is_completed() -> Column:
    return col("status") == "Completed"


def deposits_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return depositor count and total and mean deposit per customer segment since the ``as_of`` month began."""
    in_current_month = in_period(col("transaction_date"), "this_month", as_of)
    is_deposit = col("transaction_type") == "Deposit"
    deposits = _read_transactions(
        spark, data_dir, is_deposit & in_current_month, "account_id", "amount"
    )
    per_account = deposits.groupBy("account_id").agg(
        F.sum("amount").alias("sum"), count("amount").alias("count")
    )
    with_accounts = per_account.join(
        read_table(spark, data_dir, "bank_accounts"), "account_id"
    )
    return with_accounts.groupBy("customer_segment").agg(
        count_distinct("customer_id").alias("customer_count"),
        total("sum").alias("total_deposits"),
        safe_divide(F.sum("sum"), F.sum("count")).alias("avg_deposit"),
    )


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    days: int = 7,
    severities: Sequence[str] = ("High", "Critical"),
) -> DataFrame:
    """Return recent fraud alerts of the given severities, with transaction and account holder details."""
    is_recent = col("alert_timestamp") >= lit(
        utc_midnight(as_of - timedelta(days=days))
    )
    alerts = read_table(spark, data_dir, "fraud_alerts").filter(
        is_recent & col("severity").isin(*severities)
    )
    alerts = snapshot(alerts.distinct())
    transactions = read_table(spark, data_dir, "bank_transactions").dropDuplicates(
        ["transaction_id"]
    )
    # When there are few alerts, Spark pushes the semi join below the deduplication shuffle.
    flagged_ids = alerts.select("transaction_id").distinct()
    flagged = transactions.join(flagged_ids, "transaction_id", "left_semi").drop(
        "status"
    )
    holders = read_table(spark, data_dir, "bank_accounts").select(
        "account_id", full_name().alias("customer_name")
    )
    return alerts.join(flagged.join(holders, "account_id"), "transaction_id").select(
        "alert_id",
        "alert_timestamp",
        "alert_type",
        "severity",
        "status",
        "risk_score",
        "amount",
        "merchant_name",
        "customer_name",
    )


def balance_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active accounts per type, with their mean, minimum and maximum balance."""
    by_type = _read_active_accounts(spark, data_dir).groupBy("account_type")
    return by_type.agg(
        count("*").alias("account_count"),
        mean("current_balance").alias("avg_balance"),
        F.min("current_balance").alias("min_balance"),
        F.max("current_balance").alias("max_balance"),
    )


def top_by_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by completed transaction volume (inflow plus outflow) across their accounts.

    If a customer's accounts differ in name or segment, the values from the lowest account ID are used.
    """
    accounts = read_table(spark, data_dir, "bank_accounts")
    completed = _read_transactions(
        spark, data_dir, _is_completed(), "account_id", "amount"
    )
    per_account = completed.groupBy("account_id").agg(
        count("*").alias("n"), F.sum(F.abs("amount")).alias("moved")
    )
    per_customer = (
        per_account.join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("transaction_count"), total("moved").alias("total_volume")
        )
    )
    attributes = accounts.select(
        "customer_id",
        "account_id",
        full_name().alias("customer_name"),
        "customer_segment",
    )
    customers = first_per_group(attributes, ["customer_id"], ["account_id"]).drop(
        "account_id"
    )
    return top_k(
        customers.join(per_customer, "customer_id"),
        [desc("total_volume"), "customer_id"],
        k,
    )


def monthly_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``monthly_summaries`` table, with one row per account and month that has completed transactions.

    Only the current balance is stored, so historical balances are derived backward from it.
    """
    amount = col("amount")
    completed = _read_transactions(
        spark, data_dir, _is_completed(), "account_id", "transaction_date", "amount"
    ).dropna()
    per_month = completed.groupBy(
        "account_id", trunc("transaction_date", "month").alias("month")
    ).agg(
        F.sum(amount).alias("net"),
        sum_or_zero(when(amount > 0, amount)).alias("total_deposits"),
        sum_or_zero(when(amount < 0, -amount)).alias("total_withdrawals"),
        count("*").alias("transaction_count"),
        F.max(F.abs(amount)).alias("largest_transaction"),
    )
    newest_first_window = Window.partitionBy("account_id").orderBy(desc("month"))
    opening_balance = col("current_balance") - F.sum("net").over(newest_first_window)
    volume = col("total_deposits") + col("total_withdrawals")
    with_balances = per_month.join(
        read_table(spark, data_dir, "bank_accounts"), "account_id"
    ).withColumn("opening", opening_balance)
    summaries = with_balances.select(
        "account_id",
        year_month("month").alias("year_month"),
        money(col("opening")).alias("opening_balance"),
        money(col("opening") + col("net")).alias("closing_balance"),
        "total_deposits",
        "total_withdrawals",
        "transaction_count",
        safe_divide(volume, col("transaction_count")).alias("avg_transaction_amount"),
        "largest_transaction",
    )
    return Warehouse(spark, target).replace("monthly_summaries", summaries)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed transaction with its account's overall, running, last-three and trailing-week totals."""
    completed = read_table(spark, data_dir, "bank_transactions").filter(_is_completed())
    totals = add_moving_totals(
        completed.select(
            "transaction_id", "account_id", "transaction_timestamp", "amount"
        ).dropna(),
        by="account_id",
        time="transaction_timestamp",
        tiebreak="transaction_id",
        value="amount",
        last_rows=3,
        span=timedelta(weeks=1),
    )
    return totals.select(
        "transaction_id",
        "account_id",
        money(col("group_total")).alias("account_total"),
        money(col("running_total")).alias("running_total"),
        money(col("last_rows_total")).alias("last_3_total"),
        money(col("span_total")).alias("week_total"),
    )


def latest_transactions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the latest ``n`` transactions for each active account; ``recency`` 1 is the most recent."""
    detail_columns = ["transaction_timestamp", "amount"]
    transactions = _read_transactions(
        spark, data_dir, isnotnull("account_id"), "account_id", *detail_columns
    )
    newest_first = [desc("transaction_timestamp"), desc("transaction_id")]
    latest = top_per_group(transactions, ["account_id"], newest_first, n, "recency")
    with_accounts = latest.join(_read_active_accounts(spark, data_dir), "account_id")
    return with_accounts.select(
        "account_id", "recency", "customer_id", "transaction_id", *detail_columns
    )


def transactions_before_alerts(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Join each fraud alert to its account's last ``n`` transactions strictly before the alert timestamp.

    Alerts are deduplicated. Those with an unknown account or no prior transactions are kept with nulls.
    """
    alerts, transactions = _read_alerts_and_transactions(spark, data_dir)
    earlier = transactions.toDF(
        "earlier_id", "account_id", "earlier_timestamp", "earlier_amount"
    )
    return join_latest_before(
        alerts,
        earlier,
        "account_id",
        "alert_timestamp",
        ["earlier_timestamp", "earlier_id"],
        n,
    )


def activity_before_alerts(
    spark: SparkSession, data_dir: str, hours: int = 7 * 24
) -> DataFrame:
    """Return each fraud alert with its account's transaction count, inflow and outflow in the preceding ``hours``."""
    alerts, transactions = _read_alerts_and_transactions(spark, data_dir)
    alert_time = col("alert_timestamp")
    amount = col("amount")
    start = timestamp_micros(
        unix_micros(alert_time) - timedelta(hours=hours) // timedelta(microseconds=1)
    )
    cash_flows = {
        "money_in": when(amount > 0, amount),
        "money_out": when(amount < 0, -amount),
    }
    sums = {"transaction_count": lit(1), **cash_flows}
    totals = add_range_totals(
        alerts,
        transactions,
        "account_id",
        start,
        alert_time,
        "transaction_timestamp",
        sums,
    )
    return totals.withColumns({name: money(col(name)) for name in cash_flows})


def _read_alerts_and_transactions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated alerts with their account ID (null if unknown), and all transactions with an account ID."""
    columns = ["account_id", "transaction_timestamp", "amount"]
    transactions = snapshot(
        _read_transactions(spark, data_dir, isnotnull("account_id"), *columns)
    )
    alerts = read_table(spark, data_dir, "fraud_alerts").select(
        "alert_id", "transaction_id", "alert_timestamp"
    )
    enriched_alerts = alerts.distinct().join(transactions, "transaction_id", "left")
    return enriched_alerts.select(*alerts.columns, "account_id"), transactions


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join transactions to accounts and flag currency mismatches in matched rows."""
    transactions = snapshot(
        _read_transactions(
            spark, data_dir, lit(True), "account_id", "amount", "currency"
        )
    )
    accounts = read_table(spark, data_dir, "bank_accounts")
    accounts = accounts.select(
        "account_id", "customer_id", "account_status", "currency"
    )
    return reconcile(
        transactions, accounts, ["account_id"], ["currency"], ("transaction", "account")
    ).select(
        "account_id",
        "transaction.transaction_id",
        "side",
        "transaction.amount",
        "account.customer_id",
        "account.account_status",
        "currency_differs",
    )


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and net amount per merchant, ignoring case. ``spellings`` counts the case variants."""
    purchases = _read_transactions(
        spark, data_dir, isnotnull("merchant_name"), "merchant_name", "amount"
    )
    per_spelling = purchases.groupBy("merchant_name").agg(
        count("*").alias("n"), F.sum("amount").alias("net")
    )
    return per_spelling.groupBy(lower("merchant_name").alias("merchant")).agg(
        count("*").alias("spellings"),
        F.sum("n").alias("transaction_count"),
        total("net").alias("net_amount"),
    )


def everyday_purchases() -> Column:
    """Return a predefined filter for mid-sized, non-ATM invoice, card and market payments with a reference ID."""
    description = col("description")
    return (
        col("status").isin("Completed", "Pending")
        & (col("channel") != "ATM")
        & col("amount").between(-500, -10)
        & isnotnull("reference_id")
        & (
            description.startswith("Card")
            | col("merchant_name").endswith("Market")
            | description.ilike("%invoice%")
        )
    )


def search_transactions(
    spark: SparkSession,
    data_dir: str,
    condition: Column | None = None,
    page: int = 3,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of transactions matching ``condition`` (default: ``everyday_purchases``), newest first."""
    condition = everyday_purchases() if condition is None else condition
    text_columns = ["merchant_name", "description"]
    matches = _read_transactions(
        spark, data_dir, condition, "transaction_timestamp", "amount", *text_columns
    )
    return paginate(
        matches, [desc("transaction_timestamp"), "transaction_id"], page, page_size
    ).select(
        "position",
        "transaction_id",
        "transaction_timestamp",
        F.abs("amount").alias("spent"),
        *text_columns,
        col("total_rows").alias("total_matches"),
    )


def result_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the top active accounts by balance, formatted for display. ``more_rows`` counts the omitted rows."""
    first_page = paginate(
        _read_active_accounts(spark, data_dir),
        [desc("current_balance"), "account_id"],
        1,
        rows,
    )
    return first_page.select(
        col("position").cast("int"),
        "account_id",
        display.dollars(col("current_balance")).alias("balance_text"),
        display.percentage(col("interest_rate")).alias("rate_text"),
        display.short_date(col("opened_date")).alias("opened_text"),
        greatest(col("total_rows") - rows, lit(0)).alias("more_rows"),
    )


def chart_pie(spark: SparkSession, data_dir: str, slices: int = 6) -> DataFrame:
    """Return each transaction type's share of transactions, grouping the least frequent types into one slice."""
    transactions = _read_transactions(
        spark, data_dir, isnotnull("transaction_type"), "transaction_type"
    )
    return charts.build_pie_slices(
        transactions, "transaction_type", slices
    ).withColumnRenamed("row_count", "transaction_count")


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate percentiles of absolute amount per transaction type, without deduplicating or sorting."""
    transactions = read_table(spark, data_dir, "bank_transactions").withColumn(
        "size", F.abs("amount")
    )
    estimates = percentile_estimates(
        transactions, "transaction_type", "size", percentiles
    )
    return estimates.withColumnRenamed("estimate", "approx_amount")
