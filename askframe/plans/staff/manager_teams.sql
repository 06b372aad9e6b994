WITH RECURSIVE teams(head_id, employee_id, reporting_line) AS (
    SELECT employee_id, employee_id, [employee_id]
    FROM employees
    WHERE is_active AND title IN ('Director', 'Head of Unit', 'Crew Chief')
    UNION ALL
    SELECT t.head_id, e.employee_id, list_append(t.reporting_line, e.employee_id)
    FROM teams t JOIN employees e ON e.manager_id = t.employee_id
    WHERE len(t.reporting_line) <= 3 AND NOT list_contains(t.reporting_line, e.employee_id)
)
SELECT head_id, employee_id, (len(reporting_line) - 1)::INT AS depth, reporting_line FROM teams WHERE depth > 0
