WITH judged AS (
    SELECT request_id, CASE WHEN json_valid(answer_reply) THEN answer_reply::JSON END AS doc,
           CASE WHEN answer_reply IS NULL THEN 'no_reply'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN json_type(doc, 'response') IS DISTINCT FROM 'VARCHAR' THEN 'bad_response'
                WHEN json_type(doc, 'confidence') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR TRY_CAST(doc ->> 'confidence' AS DOUBLE) NOT BETWEEN 0 AND 1 THEN 'bad_confidence' END AS error
    FROM (SELECT DISTINCT request_id, answer_reply FROM agent_requests)
)
SELECT request_id, CASE WHEN error IS NULL THEN doc ->> 'response' END AS response,
       CASE WHEN error IS NULL THEN coalesce((doc ->> 'confidence')::DOUBLE, 1) END AS confidence, error
FROM judged
