WITH types AS (
    SELECT transaction_type, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, transaction_type) AS place,
           count(*) OVER () > 6 AND place >= 6 AS is_folded
    FROM (SELECT DISTINCT * FROM bank_transactions)
    WHERE transaction_type IS NOT NULL
    GROUP BY transaction_type
)
SELECT least(place, 6)::INT AS position, if(is_folded, 'Other', transaction_type) AS label,
       sum(n)::BIGINT AS transaction_count, 100 * sum(n) / (SELECT sum(n) FROM types) AS share_pct
FROM types
GROUP BY position, label
