WITH
-- include agent/audited_statements.sql
SELECT request_id, attempt, blocked_calls FROM audited_statements
