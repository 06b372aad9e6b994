WITH roles AS (
    SELECT DISTINCT a.actor_id, a.first_name, a.last_name, film_id, title
    FROM (SELECT film_id, title, unnest(actors) AS a FROM films)
    WHERE a.actor_id IS NOT NULL
), pieces AS (
    SELECT actor_id, first_name, last_name, category, string_agg(title, ', ' ORDER BY title) AS titles
    FROM roles JOIN (SELECT DISTINCT film_id, unnest(categories) AS category FROM films) USING (film_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT actor_id, first_name, last_name, count(*) AS film_count,
       (SELECT string_agg(category || ': ' || titles, ', ' ORDER BY category) FROM pieces p
        WHERE p.actor_id = r.actor_id AND p.first_name IS NOT DISTINCT FROM r.first_name
          AND p.last_name IS NOT DISTINCT FROM r.last_name) AS film_info
FROM roles r
GROUP BY actor_id, first_name, last_name
