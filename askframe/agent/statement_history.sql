WITH resolved AS (
-- include agent/resolve_questions.sql
), responses AS (
-- include agent/generate_responses.sql
), exchanges AS (
    SELECT * FROM (SELECT DISTINCT request_id, thread_id, asked_at, question FROM agent_requests)
    JOIN resolved USING (request_id) JOIN responses USING (request_id)
), messages AS (
    SELECT *, 1 AS step, 'question' AS kind, question AS text FROM exchanges
    UNION ALL SELECT *, 2, 'sql', statement FROM exchanges WHERE outcome = 'accepted'
    UNION ALL SELECT *, 3, 'answer', response FROM exchanges WHERE outcome = 'accepted' AND response IS NOT NULL
)
SELECT request_id, thread_id,
       coalesce(list(kind) OVER earlier, []) AS kinds, coalesce(list(text) OVER earlier, []) AS texts
FROM messages
WINDOW earlier AS (PARTITION BY thread_id ORDER BY asked_at, request_id, step ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY step = 1 AND domain_name IS NOT NULL
