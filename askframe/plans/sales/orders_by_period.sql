SELECT 'last_month' AS period, count(*) AS order_count
FROM orders WHERE o_orderdate >= '2001-06-01' AND o_orderdate < '2001-07-01'
UNION ALL SELECT 'this_month', count(*) FROM orders WHERE o_orderdate >= '2001-07-01'
UNION ALL SELECT 'past_7_days', count(*) FROM orders WHERE o_orderdate >= '2001-07-08'
UNION ALL SELECT 'this_year', count(*) FROM orders WHERE year(o_orderdate) = 2001
