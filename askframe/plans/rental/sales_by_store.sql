WITH sales AS (
    SELECT store_id, sum(p.amount) AS total_sales
    FROM (SELECT inventory_id, unnest(payments) AS p FROM rentals) JOIN film_copies USING (inventory_id)
    WHERE p.amount IS NOT NULL
    GROUP BY store_id
)
SELECT store_id, store_city || ',' || store_country AS store, store_manager AS manager, total_sales
FROM sales JOIN film_copies USING (store_id)
QUALIFY inventory_id = min(inventory_id) OVER (PARTITION BY store_id)
