SELECT transaction_date, transaction_type, count(*) AS transaction_count, sum(amount) AS net_amount
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE transaction_date IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
