SELECT o_orderkey AS order_id, o_orderstatus AS status, count(l_orderkey) AS line_count,
       sum(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(18, 2))) AS line_total
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey, o_orderstatus
