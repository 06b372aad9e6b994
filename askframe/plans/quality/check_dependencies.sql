SELECT table_name, determinant, dependent, determinant_value, count(DISTINCT [value]) AS dependent_values,
       count(*) AS row_count
FROM (
    SELECT 'bank_accounts' AS table_name, 'customer_id' AS determinant, 'customer_segment' AS dependent,
           customer_id AS determinant_value, customer_segment AS value
    FROM bank_accounts
    UNION ALL SELECT 'bank_accounts', 'customer_id', 'last_name', customer_id, last_name FROM bank_accounts
    UNION ALL SELECT 'fraud_alerts', 'alert_id', 'status', alert_id, status FROM fraud_alerts
    UNION ALL SELECT 'reservations', 'hotel_name', 'hotel_city', hotel_name, hotel_city FROM reservations
)
GROUP BY ALL
HAVING dependent_values > 1
