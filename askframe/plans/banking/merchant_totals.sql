SELECT lower(merchant_name) AS merchant, count(DISTINCT merchant_name) AS spellings,
       count(*) AS transaction_count, sum(amount) AS net_amount
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE merchant_name IS NOT NULL
GROUP BY merchant
