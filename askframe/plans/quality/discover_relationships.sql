WITH records AS (
    SELECT DISTINCT 'bank_accounts' AS table_name, to_json(t) AS record FROM bank_accounts t
    UNION SELECT 'bank_transactions', to_json(t) FROM bank_transactions t
    UNION SELECT 'fraud_alerts', to_json(t) FROM fraud_alerts t
    UNION SELECT 'films', to_json(t) FROM films t
    UNION SELECT 'film_copies', to_json(t) FROM film_copies t
    UNION SELECT 'rentals', to_json(t) FROM rentals t
), cells AS (
    SELECT table_name, column_name, data_type, record ->> column_name AS value, count(*) AS copies
    FROM records JOIN information_schema.columns USING (table_name)
    WHERE data_type IN ('VARCHAR', 'BIGINT')
    GROUP BY ALL
), described AS (
    SELECT *, count(value) OVER own AS n_values, bool_and(value IS NOT NULL AND copies = 1) OVER own AS is_key,
           bool_or(value IS NOT NULL AND copies > 1) OVER own AS repeats
    FROM cells
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
       p.column_name AS parent_column, c.n_values AS child_values, count(*) AS matched_values,
       p.n_values AS parent_values, CASE WHEN c.repeats THEN 'many_to_one' ELSE 'one_to_one' END AS cardinality
FROM described c JOIN described p USING (data_type, value)
WHERE p.is_key AND (c.table_name, c.column_name) <> (p.table_name, p.column_name)
GROUP BY ALL
HAVING 10 * matched_values >= 9 * child_values
