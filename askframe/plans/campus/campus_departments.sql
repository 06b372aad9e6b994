WITH
-- include plans/campus/campus_tables.sql
SELECT dept_name, coalesce(instructors, 0) AS instructors, avg_salary, coalesce(students, 0) AS students, avg_credits
FROM (SELECT dept_name, count(*) AS instructors, avg(salary) AS avg_salary FROM instructor GROUP BY dept_name)
FULL JOIN (SELECT dept_name, count(*) AS students, avg(tot_cred) AS avg_credits FROM student GROUP BY dept_name)
    USING (dept_name)
WHERE dept_name IS NOT NULL
