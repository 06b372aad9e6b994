WITH
-- include plans/campus/campus_entries.sql
, graduates AS (SELECT id FROM campus_entries WHERE list = 'student' AND tot_cred >= 120
), leavers AS (SELECT id FROM campus_entries WHERE list = 'instructor' AND dept_name = 'Geology'
), marked AS (
    SELECT list, CASE list WHEN 'student' THEN tot_cred >= 120
                           WHEN 'instructor' THEN dept_name = 'Geology'
                           WHEN 'takes' THEN id IN (FROM graduates)
                           WHEN 'teaches' THEN id IN (FROM leavers)
                           ELSE s_id IN (FROM graduates) END IS TRUE AS is_deleted,
           list = 'advisor' AND i_id IN (FROM leavers) AS loses_advisor
    FROM campus_entries
)
SELECT table_name, count(list) AS entries_before, count(*) FILTER (is_deleted) AS deleted,
       count(*) FILTER (loses_advisor AND NOT is_deleted) AS set_null, count(*) FILTER (NOT is_deleted) AS entries_after
FROM (SELECT unnest(['student', 'instructor', 'takes', 'teaches', 'advisor']) AS table_name)
LEFT JOIN marked ON list = table_name
GROUP BY table_name
