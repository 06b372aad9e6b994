WITH kept AS (
    FROM (SELECT DISTINCT * FROM conversations WHERE role IS DISTINCT FROM 'system')
    QUALIFY row_number() OVER (
        PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, role DESC NULLS LAST, text DESC NULLS LAST) <= 6
)
SELECT conv_id, row_number() OVER thread::INT AS position, turn, role, text
FROM kept
WINDOW thread AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)
