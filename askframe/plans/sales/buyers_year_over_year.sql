WITH
-- include plans/sales/priced_orders.sql
, yearly AS (
    SELECT o_custkey AS customer_id, year(o_orderdate) AS year, count(*) AS placed, sum(amount) AS spent
    FROM priced_orders WHERE o_custkey IS NOT NULL GROUP BY ALL
)
SELECT customer_id, coalesce(a.placed, 0) AS orders_1999, coalesce(b.placed, 0) AS orders_2000,
       a.spent AS spent_1999, b.spent AS spent_2000,
       CASE WHEN a.placed IS NULL THEN 'new' WHEN b.placed IS NULL THEN 'lost' ELSE 'kept' END AS movement
FROM (FROM yearly WHERE year = 1999) a FULL JOIN (FROM yearly WHERE year = 2000) b USING (customer_id)
