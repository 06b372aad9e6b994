WITH names AS (
    SELECT employee_id, unnest([first_name, last_name]) AS spelling FROM employees
    UNION ALL BY NAME
    SELECT customer_id, unnest([first_name, last_name]) AS spelling FROM bank_accounts
    UNION ALL BY NAME
    SELECT a.actor_id, unnest([a.first_name, a.last_name]) AS spelling FROM (SELECT unnest(actors) AS a FROM films)
)
SELECT min(spelling) AS name, count(DISTINCT spelling) AS spellings, count(DISTINCT employee_id) AS employee_count,
       count(DISTINCT customer_id) AS holder_count, count(DISTINCT actor_id) AS actor_count
FROM names
WHERE spelling IS NOT NULL
-- The primary weights of a sort key end at its first byte 01. English adds no rules of its own.
GROUP BY regexp_extract(icu_sort_key(rtrim(spelling, ' '), 'en'), '^((?:..)*?)01', 1)
