WITH people AS (
    SELECT employee_id, first_name, last_name FROM employees
    UNION ALL BY NAME
    SELECT customer_id, first_name, last_name FROM bank_accounts
), keyed AS (
    -- The primary weights of a sort key end at its first byte 01. English adds no rules of its own.
    SELECT *, [regexp_extract(icu_sort_key(rtrim(name, ' '), 'en'), '^((?:..)*?)01', 1)
               FOR name IN [first_name, last_name]] AS sort_keys
    FROM people
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       count(DISTINCT h.customer_id) AS holder_count, count(*) AS account_count, min(h.customer_id) AS first_holder_id
FROM keyed e JOIN keyed h USING (sort_keys)
WHERE e.employee_id IS NOT NULL AND h.customer_id IS NOT NULL
GROUP BY ALL
