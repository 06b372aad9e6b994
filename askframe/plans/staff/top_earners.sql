SELECT employee_id, department, salary,
       rank() OVER (PARTITION BY department ORDER BY salary DESC)::INT AS salary_rank,
       row_number() OVER (PARTITION BY department ORDER BY salary DESC, employee_id)::INT AS row_no
FROM employees
WHERE is_active AND salary IS NOT NULL
QUALIFY salary_rank <= 3
