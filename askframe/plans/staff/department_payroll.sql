SELECT department, count(*) AS headcount, sum(salary) AS payroll, avg(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       100 * sum(salary)::DOUBLE / nullif(sum(sum(salary)) OVER (), 0)::DOUBLE AS payroll_pct
FROM employees
WHERE is_active AND department IS NOT NULL
GROUP BY department
