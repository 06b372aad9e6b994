SELECT rating, list_position(['G', 'PG', 'PG-13', 'R', 'NC-17'], rating) AS strictness, count(*) AS film_count,
       avg(rental_duration) AS avg_rental_days, avg(rental_rate) AS avg_rental_rate
FROM films
GROUP BY rating
