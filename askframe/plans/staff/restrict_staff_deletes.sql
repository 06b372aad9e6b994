WITH RECURSIVE needed AS (
    SELECT employee_id FROM (SELECT employee_id, unnest(time_off) AS request FROM employees)
    WHERE request.status = 'Pending'
    UNION
    SELECT manager_id FROM needed JOIN employees USING (employee_id) WHERE manager_id IS NOT NULL
), gone AS (
    SELECT employee_id FROM employees WHERE NOT is_active AND employee_id NOT IN (SELECT employee_id FROM needed)
    UNION
    SELECT e.employee_id FROM gone JOIN employees e ON e.manager_id = gone.employee_id
)
SELECT employee_id,
       CASE WHEN employee_id IN (SELECT employee_id FROM gone) THEN if(NOT is_active, 'deleted', 'cascaded')
            ELSE if(NOT is_active, 'restricted', 'kept') END AS outcome
FROM employees
