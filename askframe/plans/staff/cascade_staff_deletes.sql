WITH RECURSIVE removed(employee_id) AS (
    SELECT employee_id FROM employees WHERE NOT is_active
    UNION
    SELECT e.employee_id FROM employees e JOIN removed r ON e.manager_id = r.employee_id
), outcomes AS (
    SELECT 'cascade' AS rule, employee_id, manager_id,
           CASE WHEN NOT is_active THEN 'deleted' WHEN employee_id IN (FROM removed) THEN 'cascaded'
                ELSE 'kept' END AS outcome
    FROM employees
    UNION ALL
    SELECT 'set_null', e.employee_id, e.manager_id,
           CASE WHEN NOT e.is_active THEN 'deleted' WHEN NOT m.is_active THEN 'cleared' ELSE 'kept' END
    FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
)
SELECT rule, employee_id, outcome, CASE WHEN outcome = 'kept' THEN manager_id END AS manager_id FROM outcomes
