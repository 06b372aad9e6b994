WITH
-- include plans/sales/priced_orders.sql
SELECT o_orderkey AS order_id, row_number() OVER (ORDER BY o_orderdate::DATE NULLS LAST, o_orderkey) AS position,
       o_orderdate::DATE AS order_date, amount AS total_amount, c_name AS customer_name
FROM priced_orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderstatus = 'P'
