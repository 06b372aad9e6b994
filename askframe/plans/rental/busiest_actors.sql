SELECT row_number() OVER busiest_first::INT AS position, a.actor_id, a.first_name, a.last_name,
       count(DISTINCT film_id) AS film_count
FROM (SELECT film_id, unnest(actors) AS a FROM films)
WHERE a.actor_id IS NOT NULL
GROUP BY a.actor_id, a.first_name, a.last_name
WINDOW busiest_first AS (
    ORDER BY count(DISTINCT film_id) DESC, a.actor_id, a.first_name NULLS FIRST, a.last_name NULLS FIRST)
QUALIFY position <= 10
