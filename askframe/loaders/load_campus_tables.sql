WITH
-- include plans/campus/campus_tables.sql
SELECT list AS table_name, outcome, count(*) AS entries
FROM (FROM first_tier UNION ALL FROM second_tier UNION ALL FROM third_tier)
GROUP BY ALL
