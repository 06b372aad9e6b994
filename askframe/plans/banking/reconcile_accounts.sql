SELECT coalesce(t.account_id, a.account_id) AS account_id, transaction_id,
       CASE WHEN a.account_id IS NULL THEN 'transaction_only' WHEN transaction_id IS NULL THEN 'account_only'
            ELSE 'both' END AS side,
       amount, customer_id, account_status,
       CASE WHEN side = 'both' THEN t.currency IS DISTINCT FROM a.currency END AS currency_differs
FROM (SELECT DISTINCT * FROM bank_transactions) t FULL JOIN bank_accounts a ON t.account_id = a.account_id
