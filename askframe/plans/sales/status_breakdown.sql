WITH
-- include plans/sales/priced_orders.sql
SELECT o_orderstatus AS status, count(*) AS order_count, sum(amount) AS total_amount
FROM priced_orders
GROUP BY o_orderstatus
