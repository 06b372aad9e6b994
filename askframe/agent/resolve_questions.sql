WITH
-- include agent/audited_statements.sql
, first_passes AS (
    SELECT request_id, min(attempt) AS passed_at, arg_min(statement, attempt) AS statement
    FROM audited_statements WHERE status = 'valid' AND attempt <= 4 AND domain_name IS NOT NULL
    GROUP BY request_id
)
SELECT request_id, domain_name,
       CASE WHEN domain_name IS NULL THEN 'out_of_scope' WHEN passed_at IS NOT NULL THEN 'accepted'
            WHEN len(sql_replies) >= 4 THEN 'rejected' ELSE 'unfinished' END AS outcome,
       if(domain_name IS NULL, 0, coalesce(passed_at, least(coalesce(len(sql_replies), 0), 4)))::INT AS attempts,
       statement, if(passed_at IS NULL, NULL, row_cap) AS row_cap
FROM routed_requests LEFT JOIN first_passes USING (request_id)
