SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'bank_transactions' AS table_name, 'account_id' AS column_name, account_id AS missing_value
    FROM bank_transactions ANTI JOIN bank_accounts USING (account_id)
    UNION ALL SELECT 'fraud_alerts', 'transaction_id', transaction_id
    FROM fraud_alerts ANTI JOIN bank_transactions USING (transaction_id)
    UNION ALL SELECT 'employees', 'manager_id', e.manager_id::VARCHAR
    FROM employees e ANTI JOIN employees m ON e.manager_id = m.employee_id
    UNION ALL SELECT 'film_copies', 'film_id', film_id::VARCHAR FROM film_copies ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'rentals', 'inventory_id', inventory_id::VARCHAR
    FROM rentals ANTI JOIN film_copies USING (inventory_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
