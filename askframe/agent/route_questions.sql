WITH
-- include agent/routed_requests.sql
SELECT request_id, thread_id, domain_name, if(domain_name IS NULL, 'out_of_scope', NULL) AS error FROM routed_requests
