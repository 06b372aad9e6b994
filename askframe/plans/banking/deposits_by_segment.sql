SELECT customer_segment, count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS total_deposits, avg(amount) AS avg_deposit
FROM (SELECT DISTINCT * FROM bank_transactions) JOIN bank_accounts USING (account_id)
WHERE transaction_type = 'Deposit' AND transaction_date >= '2025-12-01'
GROUP BY customer_segment
