WITH
-- include agent/schema_texts.sql
FROM schema_texts
