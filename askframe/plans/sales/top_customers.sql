WITH
-- include plans/sales/priced_orders.sql
SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, c_custkey)::INT AS position,
       c_custkey AS customer_id, c_name AS customer_name, r_name AS region,
       count(*) AS order_count, sum(amount) AS total_spent
FROM priced_orders
JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY c_custkey, c_name, r_name
QUALIFY position <= 5
