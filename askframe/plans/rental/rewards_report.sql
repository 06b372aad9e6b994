WITH paid AS (
    SELECT customer_id, count(*) AS payment_count, sum(p.amount) AS total_paid
    FROM (SELECT customer_id, unnest(payments) AS p FROM rentals)
    WHERE p.payment_date >= '2025-09-01 00:00:00+00' AND p.payment_date < '2025-10-01 00:00:00+00'
    GROUP BY customer_id
    HAVING payment_count > 1 AND total_paid > 5
)
SELECT customer_id, customer_name, customer_email, payment_count, total_paid
FROM paid JOIN rentals USING (customer_id)
QUALIFY rental_id = max(rental_id) OVER (PARTITION BY customer_id)
