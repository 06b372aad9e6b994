SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.department,
       m.first_name || ' ' || m.last_name AS manager_name,
       (SELECT count(*) FROM employees r WHERE r.manager_id = e.employee_id) AS direct_reports,
       if(e.is_active, 'active', '') AS note,
       (2025 - year(e.hire_date))::INT AS calendar_years,
       if(e.hire_date > '2025-12-15', 0, calendar_years - (strftime(e.hire_date, '%m%d') > '1215')::INT) AS full_years
FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id
