WITH messages AS (
    SELECT thread_id, asked_at, request_id, 0 AS part, 'user' AS role, question AS text FROM agent_requests
    UNION
    SELECT thread_id, asked_at, request_id, 1, 'assistant', answer_reply FROM agent_requests
    WHERE answer_reply IS NOT NULL
), kept AS (
    FROM messages
    QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY asked_at DESC, request_id DESC, part DESC) <= 6
)
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY asked_at, request_id, part)::INT AS position,
       request_id, role, text
FROM kept
