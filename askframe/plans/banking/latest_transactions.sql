SELECT account_id, row_number() OVER newest_first::INT AS recency, customer_id, transaction_id,
       transaction_timestamp, amount
FROM (SELECT DISTINCT * FROM bank_transactions) JOIN bank_accounts USING (account_id)
WHERE account_status = 'Active'
WINDOW newest_first AS (PARTITION BY account_id ORDER BY transaction_timestamp DESC NULLS LAST, transaction_id DESC)
QUALIFY recency <= 3
