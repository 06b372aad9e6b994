SELECT alert_id, alert_timestamp, alert_type, severity, a.status, risk_score, amount, merchant_name,
       first_name || ' ' || last_name AS customer_name
FROM (SELECT DISTINCT * FROM fraud_alerts) a
JOIN (SELECT DISTINCT * FROM bank_transactions) USING (transaction_id)
JOIN bank_accounts USING (account_id)
WHERE severity IN ('High', 'Critical') AND alert_timestamp >= '2025-12-08 00:00:00+00'
