WITH
-- include agent/audited_statements.sql
SELECT request_id, attempt, requested_limit, effective_limit,
       CASE WHEN requested_limit IS NULL THEN 'added' WHEN requested_limit > row_cap THEN 'lowered' END AS warning
FROM audited_statements
