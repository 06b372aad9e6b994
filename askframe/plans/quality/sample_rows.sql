WITH lines AS (
    SELECT 'films' AS table_name, 0 AS line_no, ['film_id', 'title', 'description', 'rating'] AS cells
    UNION ALL SELECT 'films', row_number() OVER (ORDER BY film_id), [film_id::VARCHAR, title, description, rating]
    FROM films
    UNION ALL SELECT 'product_feed', 0, ['feed_seq', 'body']
    UNION ALL SELECT 'product_feed', row_number() OVER (ORDER BY feed_seq), [feed_seq::VARCHAR, body] FROM product_feed
    UNION ALL SELECT 'film_copies', 0,
        ['inventory_id', 'film_id', 'store_id', 'store_city', 'store_country', 'store_manager']
    UNION ALL SELECT 'film_copies', row_number() OVER (ORDER BY inventory_id),
        [inventory_id::VARCHAR, film_id::VARCHAR, store_id::VARCHAR, store_city, store_country, store_manager]
    FROM film_copies
)
SELECT table_name, line_no::INT AS line_no,
       '  ' || array_to_string([left(coalesce(cell, 'None'), 50) FOR cell IN cells], chr(9)) AS line
FROM lines
WHERE line_no <= 3
