WITH cells AS (
    SELECT 'bank_accounts' AS table_name, * FROM (
        UNPIVOT (SELECT * EXCLUDE (opened_date, current_balance, credit_limit, interest_rate) FROM bank_accounts)
        ON COLUMNS(*))
    UNION ALL SELECT 'bank_transactions', * FROM (
        UNPIVOT (SELECT * EXCLUDE (transaction_timestamp, transaction_date, amount) FROM bank_transactions)
        ON COLUMNS(*))
    UNION ALL SELECT 'fraud_alerts', * FROM (
        UNPIVOT (SELECT * EXCLUDE (alert_timestamp, risk_score) FROM fraud_alerts) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value, count(*) AS row_count
FROM cells
GROUP BY table_name, name, value
QUALIFY count(*) OVER (PARTITION BY table_name, name) <= 20
