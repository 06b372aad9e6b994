SELECT transaction_id, account_id,
       sum(amount) OVER (PARTITION BY account_id) AS account_total,
       sum(amount) OVER (in_order ROWS UNBOUNDED PRECEDING) AS running_total,
       sum(amount) OVER (in_order ROWS 2 PRECEDING) AS last_3_total,
       sum(amount) OVER (by_time RANGE 604800000000 PRECEDING) AS week_total
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE status = 'Completed' AND account_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND amount IS NOT NULL
WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id),
       by_time AS (PARTITION BY account_id ORDER BY epoch_us(transaction_timestamp))
