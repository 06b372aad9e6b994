WITH
-- include plans/sales/priced_orders.sql
SELECT n_name AS nation, count(DISTINCT c_custkey) AS buyers, count(*) AS order_count, sum(amount) AS sales,
       100 * sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS sales_pct
FROM priced_orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name
