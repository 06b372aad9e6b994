WITH volumes AS (
    SELECT customer_id, count(*) AS transaction_count, sum(abs(amount)) AS total_volume
    FROM (SELECT DISTINCT * FROM bank_transactions) JOIN bank_accounts USING (account_id)
    WHERE status = 'Completed'
    GROUP BY customer_id
), holders AS (
    FROM bank_accounts QUALIFY account_id = min(account_id) OVER (PARTITION BY customer_id)
)
SELECT row_number() OVER (ORDER BY total_volume DESC NULLS LAST, customer_id)::INT AS position, customer_id,
       first_name || ' ' || last_name AS customer_name, customer_segment, transaction_count, total_volume
FROM volumes JOIN holders USING (customer_id)
QUALIFY position <= 5
