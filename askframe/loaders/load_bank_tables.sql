WITH accounts AS (
    SELECT current_balance AS amount, count(*) AS copies,
           list_count([account_id, customer_id, first_name, last_name, customer_segment, account_type, account_status,
                       opened_date::VARCHAR, current_balance::VARCHAR]) = 9 AS is_complete
    FROM (SELECT *, a AS whole FROM bank_accounts a) GROUP BY whole, amount, is_complete
), transactions AS (
    SELECT amount, count(*) AS copies,
           list_count([transaction_id, account_id, transaction_timestamp::VARCHAR, transaction_date::VARCHAR,
                       transaction_type, amount::VARCHAR, channel, status]) = 8 AS is_complete
    FROM (SELECT *, t AS whole FROM bank_transactions t) GROUP BY whole, amount, is_complete
), alerts AS (
    SELECT count(*) AS copies,
           list_count([alert_id, transaction_id, alert_timestamp::VARCHAR, alert_type, severity, status,
                       risk_score::VARCHAR]) = 7 AS is_complete
    FROM (SELECT *, f AS whole FROM fraud_alerts f) GROUP BY whole, is_complete
), pooled AS (
    SELECT 'bank_accounts' AS table_name, * FROM accounts
    UNION ALL SELECT 'bank_transactions', * FROM transactions
    UNION ALL SELECT 'fraud_alerts', NULL, * FROM alerts
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_read, coalesce(sum(copies - 1), 0)::BIGINT AS rows_repeated,
       count(*) FILTER (NOT is_complete) AS rows_rejected, count(*) FILTER (is_complete) AS rows_loaded,
       CASE WHEN table_name <> 'fraud_alerts' THEN coalesce(sum(amount) FILTER (is_complete), 0) END AS control_total
FROM (SELECT unnest(['bank_accounts', 'bank_transactions', 'fraud_alerts']) AS table_name)
LEFT JOIN pooled USING (table_name)
GROUP BY table_name
