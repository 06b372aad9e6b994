SELECT kind, partner_id, name, n_name AS nation, r_name AS region
FROM (
    SELECT 'customer' AS kind, c_custkey AS partner_id, c_name AS name, c_nationkey AS nation_key FROM customer
    UNION ALL SELECT 'supplier', s_suppkey, s_name, s_nationkey FROM supplier
)
JOIN nation ON nation_key = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
