SELECT alert_id, alert_timestamp, severity, a.status, transaction_id, account_id, amount, customer_id
FROM (SELECT DISTINCT * FROM fraud_alerts) a
JOIN (SELECT DISTINCT * FROM bank_transactions) USING (transaction_id)
LEFT JOIN bank_accounts USING (account_id)
