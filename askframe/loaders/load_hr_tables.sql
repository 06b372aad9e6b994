WITH staff AS (
    SELECT *, [if(length(first_name) <= 50, NULL, 'first_name'), if(length(last_name) <= 50, NULL, 'last_name'),
               if(length(email) <= 100, NULL, 'email'), if(length(department) <= 100, NULL, 'department'),
               if(length(title) <= 100, NULL, 'title'), if(hire_date IS NULL, 'hire_date', NULL),
               if(salary IS NULL, 'salary', NULL)] AS found,
           if(list_count(found) > 0, 'employee_id', NULL) AS inherited
    FROM employees
), records AS (
    SELECT 'employees' AS table_name, employee_id, 0 AS entry_no, found FROM staff
    UNION ALL
    SELECT 'reviews', employee_id, n,
           [inherited, if(r.review_date IS NULL, 'review_date', NULL), if(r.rating BETWEEN 1 AND 5, NULL, 'rating'),
            if(length(r.comments) > 500, 'comments', NULL)]
    FROM (SELECT *, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS n FROM staff)
    UNION ALL
    SELECT 'time_off', employee_id, n,
           [inherited, if(t.start_date IS NULL, 'start_date', NULL), if(t.end_date IS NULL, 'end_date', NULL),
            if(t.days_requested IS NULL, 'days_requested', NULL),
            if(t.leave_type IN ('Vacation', 'Sick', 'Personal', 'Conference'), NULL, 'leave_type'),
            if(t.status IN ('Pending', 'Approved', 'Denied'), NULL, 'status')]
    FROM (SELECT *, unnest(time_off) AS t, generate_subscripts(time_off, 1) AS n FROM staff)
)
SELECT table_name, employee_id, entry_no::INT AS entry_no, list_sort(list_distinct(found)) AS faults
FROM records
WHERE list_count(found) > 0
