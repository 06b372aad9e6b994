WITH
-- include agent/audited_statements.sql
SELECT request_id, attempt, document_status AS status, keywords FROM audited_statements WHERE source_kind = 'document'
