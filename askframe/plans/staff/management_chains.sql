WITH RECURSIVE chains(employee_id, superior_id, path) AS (
    SELECT employee_id, employee_id, [employee_id] FROM employees
    UNION ALL
    SELECT c.employee_id, m.employee_id, list_append(c.path, m.employee_id)
    FROM chains c
    JOIN employees s ON s.employee_id = c.superior_id
    JOIN employees m ON m.employee_id = s.manager_id
    WHERE NOT list_contains(c.path, m.employee_id)
)
SELECT employee_id, superior_id, (len(path) - 1)::INT AS depth FROM chains WHERE len(path) > 1
