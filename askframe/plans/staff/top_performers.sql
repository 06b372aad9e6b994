SELECT row_number() OVER best_first::INT AS position, employee_id, review_no::INT AS review_no,
       first_name || ' ' || last_name AS employee_name, department, title, r.rating, r.review_date, r.comments
FROM (SELECT *, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS review_no FROM employees)
WHERE department IS NOT NULL AND year(r.review_date) = 2025
WINDOW best_first AS (ORDER BY r.rating DESC NULLS LAST, r.review_date DESC, employee_id, review_no)
QUALIFY position <= 10
