WITH keyed AS (
    SELECT 'bank_transactions' AS table_name, [transaction_id] AS key, to_json(t) AS whole FROM bank_transactions t
    UNION ALL SELECT 'fraud_alerts', [alert_id], to_json(t) FROM fraud_alerts t
    UNION ALL SELECT 'reservations', [reservation_key::VARCHAR], to_json(t) FROM reservations t
    UNION ALL SELECT 'lineitem', [l_orderkey::VARCHAR, l_linenumber::VARCHAR], to_json(t) FROM lineitem t
)
SELECT table_name, array_to_string([coalesce(part, '') FOR part IN key], '|') AS key_text, row_count, distinct_rows
FROM (SELECT table_name, key, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows FROM keyed GROUP BY ALL)
WHERE row_count > 1 OR list_count(key) < len(key)
