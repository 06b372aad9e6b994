SELECT rental_id, rental_date, customer_id, return_date, coalesce(len(payments), 0)::INT AS payment_count
FROM rentals
WHERE (return_date < '2025-07-01 00:00:00+00') IS NOT TRUE
