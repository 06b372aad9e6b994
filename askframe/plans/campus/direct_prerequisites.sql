WITH
-- include plans/campus/campus_tables.sql
SELECT p.course_id, c.title, p.prereq_id, required.title AS prereq_title
FROM prereq p JOIN course c ON c.course_id = p.course_id JOIN course required ON required.course_id = p.prereq_id
