SELECT conv_id, row_number() OVER thread::INT AS message_no, turn, role,
       count(*) FILTER (role = 'user') OVER thread::INT AS exchange_no
FROM (SELECT DISTINCT * FROM conversations)
WINDOW thread AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)
