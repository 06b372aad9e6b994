WITH
-- include plans/sales/priced_orders.sql
, placed AS (
    SELECT grain, date_trunc(grain, o_orderdate)::DATE AS period_start, amount
    FROM priced_orders, (VALUES ('day'), ('week'), ('month')) grains(grain)
    WHERE o_orderdate IS NOT NULL
), periods AS (
    SELECT grain, unnest(generate_series(first, last, ('1 ' || grain)::INTERVAL))::DATE AS period_start
    FROM (SELECT grain, min(period_start) AS first, max(period_start) AS last FROM placed GROUP BY grain)
)
SELECT grain, period_start, count(placed.grain) AS order_count, coalesce(sum(amount), 0) AS revenue
FROM periods LEFT JOIN placed USING (grain, period_start)
GROUP BY ALL
