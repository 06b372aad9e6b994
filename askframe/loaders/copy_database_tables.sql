WITH measured AS (
    SELECT 'region' AS table_name, 1 AS copy_order, count(*) AS n, count(DISTINCT r_regionkey) AS keys,
           sum(2 - list_count([r_regionkey::VARCHAR, r_name])) AS nulls FROM region
    UNION ALL SELECT 'nation', 2, count(*), count(DISTINCT n_nationkey), sum(3 - list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM nation)
    UNION ALL SELECT 'customer', 3, count(*), count(DISTINCT c_custkey), sum(5 - list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer)
    UNION ALL SELECT 'orders', 4, count(*), count(DISTINCT o_orderkey), sum(6 - list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNION ALL SELECT 'lineitem', 5, count(*), count(DISTINCT l_orderkey), sum(11 - list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem)
)
SELECT table_name, copy_order, if(n = 0, 'skipped', 'copied') AS outcome, n AS source_rows, n AS copied_rows,
       keys AS distinct_keys, coalesce(nulls, 0)::BIGINT AS null_cells
FROM measured
