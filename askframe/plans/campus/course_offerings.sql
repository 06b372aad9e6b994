WITH
-- include plans/campus/campus_tables.sql
SELECT s.course_id, s.sec_id, i.id AS instructor_id, c.title, i.name AS instructor_name, s.building, s.room_number,
       (SELECT count(*) FROM takes WHERE takes.section_key = s.section_key) AS enrollment
FROM section s
JOIN course c ON c.course_id = s.course_id
LEFT JOIN teaches t ON t.section_key = s.section_key
LEFT JOIN instructor i ON i.id = t.id
WHERE s.semester = 'Fall' AND s.year = 2025
