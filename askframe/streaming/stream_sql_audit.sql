WITH
-- include agent/audited_statements.sql
SELECT request_id, attempt, domain_name, statement, status,
       CASE WHEN status = 'valid' THEN effective_limit END AS effective_limit
FROM audited_statements
WHERE domain_name IS NOT NULL
