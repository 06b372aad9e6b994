SELECT employee_id, request_no::INT AS request_no,
       row_number() OVER (ORDER BY t.start_date NULLS LAST, employee_id, request_no) AS position,
       first_name || ' ' || last_name AS employee_name, t.leave_type, t.start_date, t.end_date, t.days_requested
FROM (SELECT *, unnest(time_off) AS t, generate_subscripts(time_off, 1) AS request_no FROM employees)
WHERE t.status = 'Pending'
