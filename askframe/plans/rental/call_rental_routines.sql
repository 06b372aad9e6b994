WITH still_out AS (
    SELECT rental_id, customer_id, inventory_id, film_id, store_id,
           date_trunc('month', rental_date) + INTERVAL 1 MONTH AS month_end,
           first_value(customer_id) OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC)
           AS holder_id
    FROM rentals JOIN film_copies USING (inventory_id)
    WHERE return_date IS NULL
), stock AS (
    SELECT film_id, store_id, count(*) FILTER (inventory_id IN (SELECT inventory_id FROM still_out)) AS copies_out,
           count(*) - copies_out AS copies_in
    FROM film_copies
    GROUP BY film_id, store_id
), charges AS (
    SELECT customer_id, rental_date, rental_rate + greatest(
               0, (epoch_us(return_date) - epoch_us(rental_date) - rental_duration * 86400000000) // 86400000000
           ) AS fee
    FROM rentals JOIN film_copies USING (inventory_id) JOIN films USING (film_id)
), paid AS (
    SELECT customer_id, unnest(payments, recursive := true) FROM rentals
)
SELECT rental_id, customer_id, holder_id, copies_in, copies_out,
       (SELECT coalesce(sum(fee), 0) FROM charges c WHERE c.customer_id = o.customer_id AND rental_date <= month_end)
       - (SELECT coalesce(sum(amount), 0) FROM paid p WHERE p.customer_id = o.customer_id AND payment_date <= month_end)
       AS balance
FROM still_out o JOIN stock USING (film_id, store_id)
