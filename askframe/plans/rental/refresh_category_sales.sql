SELECT category, count(*) AS payment_count, sum(p.amount) AS total_sales
FROM (SELECT inventory_id, unnest(payments) AS p FROM rentals)
JOIN film_copies USING (inventory_id)
JOIN (SELECT DISTINCT film_id, unnest(categories) AS category FROM films) USING (film_id)
WHERE p.amount IS NOT NULL AND category IS NOT NULL
GROUP BY category
