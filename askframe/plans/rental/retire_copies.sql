SELECT inventory_id, film_id, if(inventory_id IN (SELECT inventory_id FROM rentals), 'restricted', 'deleted') AS outcome
FROM film_copies JOIN films USING (film_id)
WHERE release_year < 2010
