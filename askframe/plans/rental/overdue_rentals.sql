SELECT row_number() OVER (ORDER BY rental_date, rental_id)::INT AS position, rental_id, customer_name, customer_email,
       title, rental_date, rental_date + to_hours(24 * rental_duration) AS due_date
FROM rentals JOIN film_copies USING (inventory_id) JOIN films USING (film_id)
WHERE return_date IS NULL AND due_date < '2025-12-15 00:00:00+00'
QUALIFY position <= 20
