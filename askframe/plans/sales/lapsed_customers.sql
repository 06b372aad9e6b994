SELECT c_custkey AS customer_id, c_name AS customer_name, count(o_orderkey) AS order_count,
       max(o_orderdate)::DATE AS last_order, (DATE '2001-07-15' - last_order)::INT AS idle_days
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
WHERE NOT EXISTS (FROM orders recent WHERE recent.o_custkey = c_custkey AND recent.o_orderdate >= '2000-07-15')
GROUP BY c_custkey, c_name
