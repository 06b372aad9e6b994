SELECT row_number() OVER (ORDER BY transaction_timestamp DESC NULLS LAST, transaction_id) AS position,
       transaction_id, transaction_timestamp, abs(amount) AS spent, merchant_name, description,
       count(*) OVER () AS total_matches
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE status IN ('Completed', 'Pending') AND channel <> 'ATM' AND amount BETWEEN -500 AND -10
  AND reference_id IS NOT NULL
  AND (description ILIKE '%invoice%' OR description LIKE 'Card%' OR merchant_name LIKE '%Market')
QUALIFY position BETWEEN 41 AND 60
