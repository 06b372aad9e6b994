WITH
-- include plans/campus/campus_tables.sql
SELECT s.id AS student_id, s.name AS student_name, i.id AS advisor_id, i.name AS advisor_name,
       i.dept_name AS advisor_dept
FROM student s LEFT JOIN advisor a ON a.s_id = s.id LEFT JOIN instructor i ON i.id = a.i_id
