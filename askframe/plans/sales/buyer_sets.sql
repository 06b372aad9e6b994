WITH a AS (SELECT o_custkey AS customer_id FROM orders WHERE year(o_orderdate) = 1999),
     b AS (SELECT o_custkey AS customer_id FROM orders WHERE year(o_orderdate) = 2000)
SELECT operation, customer_id, count(*) AS copies
FROM (
    SELECT 'union_all' AS operation, * FROM (FROM a UNION ALL FROM b)
    UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
    UNION ALL SELECT 'union', * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
)
GROUP BY ALL
