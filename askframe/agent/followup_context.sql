SELECT conv_id, count(*) FILTER (role = 'user') OVER thread::INT AS question_no, turn,
       concat(lag(line, 4) OVER thread, lag(line, 3) OVER thread, lag(line, 2) OVER thread, lag(line) OVER thread)
           AS context
FROM (
    SELECT DISTINCT *, concat('- ', coalesce(role, 'unknown'), ': ', left(text, 500), E'\n') AS line
    FROM conversations WHERE role IS DISTINCT FROM 'system'
)
WINDOW thread AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)
QUALIFY role = 'user'
