SELECT employee_id, (DATE '2025-12-15' - hire_date)::INT AS service_days, salary
FROM employees
WHERE hire_date IS NOT NULL AND salary IS NOT NULL
ORDER BY md5(employee_id::VARCHAR), employee_id
LIMIT 500
