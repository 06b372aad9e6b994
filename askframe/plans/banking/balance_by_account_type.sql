SELECT account_type, count(*) AS account_count, avg(current_balance) AS avg_balance,
       min(current_balance) AS min_balance, max(current_balance) AS max_balance
FROM bank_accounts
WHERE account_status = 'Active'
GROUP BY account_type
