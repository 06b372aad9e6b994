SELECT c.inventory_id, count(rental_id) = 0 AS in_stock, count(rental_id) AS open_rentals,
       first(customer_id ORDER BY rental_date DESC, rental_id DESC) AS holder_id
FROM film_copies c LEFT JOIN (FROM rentals WHERE return_date IS NULL) r ON r.inventory_id = c.inventory_id
GROUP BY c.inventory_id
