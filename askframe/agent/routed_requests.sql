routed_requests AS (
    SELECT r.*, d.*, coalesce(max_rows, 10000) AS row_cap
    FROM (SELECT DISTINCT * FROM agent_requests) r
    LEFT JOIN agent_domains d
        ON domain_name = regexp_replace(route_reply, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
)
