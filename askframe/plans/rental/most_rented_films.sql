SELECT row_number() OVER (ORDER BY count(*) DESC, film_id)::INT AS position, film_id, title, count(*) AS rental_count
FROM rentals JOIN film_copies USING (inventory_id) JOIN films USING (film_id)
GROUP BY film_id, title
QUALIFY position <= 10
