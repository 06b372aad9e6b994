WITH names AS (
    SELECT film_id, a.first_name || ' ' || a.last_name AS stored,
           upper(a.first_name[1]) || lower(a.first_name[2:])
               || upper(a.last_name[1]) || lower(a.last_name[2:]) AS tidied
    FROM (SELECT film_id, unnest(actors) AS a FROM films)
), casts AS (
    SELECT film_id, string_agg(stored, ', ' ORDER BY stored) AS actor_names,
           string_agg(tidied, ', ' ORDER BY tidied) AS actor_names_capitalized
    FROM names GROUP BY film_id
)
SELECT DISTINCT film_id, category, title, rental_rate AS price, rating, actor_names, actor_names_capitalized
FROM (SELECT *, unnest(categories) AS category FROM films) JOIN casts USING (film_id)
WHERE category IS NOT NULL
