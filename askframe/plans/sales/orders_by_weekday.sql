SELECT strftime(o_orderdate, '%Y-%m') AS month,
       count(*) FILTER (isodow(o_orderdate) = 1) AS monday,
       count(*) FILTER (isodow(o_orderdate) = 2) AS tuesday,
       count(*) FILTER (isodow(o_orderdate) = 3) AS wednesday,
       count(*) FILTER (isodow(o_orderdate) = 4) AS thursday,
       count(*) FILTER (isodow(o_orderdate) = 5) AS friday,
       count(*) FILTER (isodow(o_orderdate) = 6) AS saturday,
       count(*) FILTER (isodow(o_orderdate) = 7) AS sunday
FROM orders
WHERE o_orderdate IS NOT NULL
GROUP BY month
