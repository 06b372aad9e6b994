WITH
-- include plans/sales/priced_orders.sql
SELECT r_name AS region, count(*) AS order_count, sum(amount) AS revenue, avg(amount) AS avg_order_value
FROM priced_orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY r_name
