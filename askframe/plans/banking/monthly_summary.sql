WITH months AS (
    SELECT account_id, strftime(transaction_date, '%Y-%m') AS year_month, current_balance,
           sum(greatest(amount, 0)) AS total_deposits, sum(greatest(-amount, 0)) AS total_withdrawals,
           count(*) AS transaction_count, avg(abs(amount)) AS avg_transaction_amount,
           max(abs(amount)) AS largest_transaction
    FROM (SELECT DISTINCT * FROM bank_transactions) JOIN bank_accounts USING (account_id)
    WHERE status = 'Completed' AND transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), closed AS (
    SELECT *, current_balance - coalesce(sum(total_deposits - total_withdrawals) OVER later, 0) AS closing_balance
    FROM months
    WINDOW later AS (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT account_id, year_month, closing_balance - total_deposits + total_withdrawals AS opening_balance,
       closing_balance, total_deposits, total_withdrawals, transaction_count, avg_transaction_amount,
       largest_transaction
FROM closed
