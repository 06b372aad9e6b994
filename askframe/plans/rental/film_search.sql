WITH terms AS (
    SELECT search, len(string_split(search, ' ')) AS needed, unnest(string_split(search, ' ')) AS word
    FROM (VALUES ('secret harbor'), ('night ferry'), ('café')) searches(search)
), occurrences AS (
    SELECT film_id, title, lower(unnest(regexp_extract_all(concat(title, ' ', description), '[\pL\p{Nd}]+'))) AS word
    FROM films
)
SELECT search, film_id, title, count(*)::INT AS hits
FROM terms JOIN occurrences USING (word)
GROUP BY search, needed, film_id, title
HAVING count(DISTINCT word) = needed
