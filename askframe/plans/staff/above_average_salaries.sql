SELECT employee_id, department, salary,
       salary * count(*) OVER () > sum(salary) OVER () AS above_overall,
       department IS NOT NULL AND salary * count(*) OVER colleagues > sum(salary) OVER colleagues AS above_department
FROM employees
WHERE salary IS NOT NULL
WINDOW colleagues AS (PARTITION BY department)
QUALIFY above_overall OR above_department
