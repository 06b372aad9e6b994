SELECT film_id AS old_film_id, row_number() OVER (ORDER BY title, film_id) AS new_film_id, title,
       (SELECT count(*) FROM film_copies c WHERE c.film_id = f.film_id) AS copies
FROM films f
