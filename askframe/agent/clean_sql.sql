WITH
-- include agent/cleaned_statements.sql
SELECT request_id, attempt, statement FROM cleaned_statements
