SELECT film_id, store_id,
       coalesce(list(inventory_id ORDER BY inventory_id) FILTER (NOT is_out), []) AS in_stock_ids,
       coalesce(list(inventory_id ORDER BY inventory_id) FILTER (is_out), []) AS out_ids
FROM (
    SELECT *, inventory_id IN (SELECT inventory_id FROM rentals WHERE return_date IS NULL) AS is_out FROM film_copies
)
GROUP BY film_id, store_id
