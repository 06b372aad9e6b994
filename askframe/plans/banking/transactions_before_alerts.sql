WITH transactions AS (
    SELECT DISTINCT * FROM bank_transactions
), alerts AS (
    SELECT DISTINCT alert_id, transaction_id, alert_timestamp, account_id
    FROM fraud_alerts LEFT JOIN transactions USING (transaction_id)
)
SELECT a.*, CASE WHEN t.transaction_id IS NOT NULL THEN row_number() OVER latest END::INT AS recency,
       t.transaction_id AS earlier_id, t.transaction_timestamp AS earlier_timestamp, t.amount AS earlier_amount
FROM alerts a LEFT JOIN transactions t ON t.account_id = a.account_id AND t.transaction_timestamp < a.alert_timestamp
WINDOW latest AS (
    PARTITION BY a.alert_id, a.transaction_id, a.alert_timestamp
    ORDER BY t.transaction_timestamp DESC, t.transaction_id DESC
)
QUALIFY row_number() OVER latest <= 3
