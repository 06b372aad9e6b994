WITH
-- include plans/campus/campus_tables.sql
SELECT DISTINCT s.name AS student_name, c.title AS course_title, t.grade
FROM takes t JOIN student s ON s.id = t.id JOIN course c ON c.course_id = t.course_id
WHERE t.grade IN ('A', 'A-') AND c.dept_name = 'Computing'
