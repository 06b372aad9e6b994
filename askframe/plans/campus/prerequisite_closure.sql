WITH RECURSIVE
-- include plans/campus/campus_entries.sql
, steps AS (
    SELECT DISTINCT course_id, prereq_id FROM campus_entries
    WHERE list = 'prereq' AND course_id IS NOT NULL AND prereq_id IS NOT NULL
), reached(course_id, prereq_id, depth) USING KEY (course_id, prereq_id) AS (
    SELECT course_id, prereq_id, 1 FROM steps
    UNION ALL
    SELECT DISTINCT r.course_id, s.prereq_id, r.depth + 1
    FROM reached r JOIN steps s ON s.course_id = r.prereq_id
    WHERE NOT EXISTS (FROM recurring.reached k WHERE k.course_id = r.course_id AND k.prereq_id = s.prereq_id)
)
FROM reached
