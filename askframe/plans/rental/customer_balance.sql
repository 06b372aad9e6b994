WITH per_rental AS (
    SELECT customer_id, rental_rate, rental_date <= '2025-12-15 00:00:00+00' AND f.film_id IS NOT NULL AS is_charged,
           (epoch_us(return_date) - epoch_us(rental_date) - rental_duration * 86400000000) // 86400000000 AS days_late,
           list_sum([p.amount FOR p IN payments IF p.payment_date <= '2025-12-15 00:00:00+00']) AS received
    FROM rentals LEFT JOIN film_copies c USING (inventory_id) LEFT JOIN films f ON f.film_id = c.film_id
)
SELECT customer_id, coalesce(sum(rental_rate) FILTER (is_charged), 0) AS rental_fees,
       coalesce(sum(days_late) FILTER (is_charged AND days_late > 0), 0)::DECIMAL(38, 2) AS late_fees,
       coalesce(sum(received), 0) AS paid, rental_fees + late_fees - paid AS balance
FROM per_rental
GROUP BY customer_id
