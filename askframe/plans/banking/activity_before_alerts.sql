WITH transactions AS (
    SELECT DISTINCT * FROM bank_transactions
), alerts AS (
    SELECT DISTINCT alert_id, transaction_id, alert_timestamp, account_id
    FROM fraud_alerts LEFT JOIN transactions USING (transaction_id)
)
SELECT a.*, count(t.transaction_id) AS transaction_count,
       coalesce(sum(t.amount) FILTER (t.amount > 0), 0) AS money_in,
       coalesce(sum(-t.amount) FILTER (t.amount < 0), 0) AS money_out
FROM alerts a
LEFT JOIN transactions t ON t.account_id = a.account_id
    AND t.transaction_timestamp >= a.alert_timestamp - INTERVAL 168 HOUR AND t.transaction_timestamp < a.alert_timestamp
GROUP BY ALL
