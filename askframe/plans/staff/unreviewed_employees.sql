WITH reviewed AS (SELECT employee_id, unnest(reviews).review_date AS day FROM employees)
SELECT employee_id, first_name || ' ' || last_name AS employee_name, department,
       (SELECT max(day) FROM reviewed r WHERE r.employee_id = e.employee_id) AS latest_review
FROM employees e
WHERE is_active AND NOT EXISTS (FROM reviewed r WHERE r.employee_id = e.employee_id AND year(day) = 2025)
