-- include plans/campus/campus_entries.sql
, keyed AS (
    SELECT *, [course_id, sec_id, semester, year::VARCHAR] AS section_key,
           CASE WHEN list IN ('instructor', 'student') THEN [id]
                WHEN list = 'advisor' THEN [s_id]
                WHEN list = 'course' THEN [course_id]
                WHEN list = 'prereq' THEN [course_id, prereq_id]
                WHEN list = 'section' THEN section_key
                ELSE [id] || section_key END AS key,
           CASE WHEN list_count(key) < len(key) THEN 'null_key'
                WHEN list = 'instructor' AND (name IS NULL OR salary <= 29000)
                  OR list = 'student' AND (name IS NULL OR tot_cred < 0)
                  OR list = 'course' AND credits <= 0
                  OR list = 'section'
                     AND (semester NOT IN ('Fall', 'Winter', 'Spring', 'Summer') OR year NOT BETWEEN 1702 AND 2099)
                THEN 'bad_value' END AS fault
    FROM campus_entries
), first_tier AS (
    SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate')) AS outcome
    FROM keyed WHERE list IN ('instructor', 'student', 'course')
    WINDOW rivals AS (PARTITION BY list, key, fault ORDER BY file_id, entry_no)
), instructor AS (FROM first_tier WHERE list = 'instructor' AND outcome = 'loaded'
), student AS (FROM first_tier WHERE list = 'student' AND outcome = 'loaded'
), course AS (FROM first_tier WHERE list = 'course' AND outcome = 'loaded'
), second_tier AS (
    SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate')) AS outcome
    FROM (
        SELECT * REPLACE (coalesce(fault, CASE
            WHEN list = 'advisor' AND (s_id NOT IN (SELECT id FROM student)
                                       OR i_id IS NOT NULL AND i_id NOT IN (SELECT id FROM instructor))
              OR list <> 'advisor' AND course_id NOT IN (SELECT course_id FROM course)
              OR list = 'prereq' AND prereq_id NOT IN (SELECT course_id FROM course)
            THEN 'orphan' END) AS fault)
        FROM keyed WHERE list IN ('advisor', 'prereq', 'section')
    )
    WINDOW rivals AS (PARTITION BY list, key, fault ORDER BY file_id, entry_no)
), advisor AS (FROM second_tier WHERE list = 'advisor' AND outcome = 'loaded'
), prereq AS (FROM second_tier WHERE list = 'prereq' AND outcome = 'loaded'
), section AS (FROM second_tier WHERE list = 'section' AND outcome = 'loaded'
), third_tier AS (
    SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate')) AS outcome
    FROM (
        SELECT * REPLACE (coalesce(fault, CASE
            WHEN NOT EXISTS (FROM section s WHERE s.section_key = keyed.section_key)
              OR list = 'teaches' AND id NOT IN (SELECT id FROM instructor)
              OR list = 'takes' AND id NOT IN (SELECT id FROM student)
            THEN 'orphan' END) AS fault)
        FROM keyed WHERE list IN ('teaches', 'takes')
    )
    WINDOW rivals AS (PARTITION BY list, key, fault ORDER BY file_id, entry_no)
), teaches AS (FROM third_tier WHERE list = 'teaches' AND outcome = 'loaded'
), takes AS (FROM third_tier WHERE list = 'takes' AND outcome = 'loaded')
