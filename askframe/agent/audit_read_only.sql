WITH
-- include agent/audited_statements.sql
SELECT request_id, attempt, read_only_status AS status, reason FROM audited_statements
