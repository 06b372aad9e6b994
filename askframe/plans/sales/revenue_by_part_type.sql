WITH lines AS (
    SELECT p_type, r_name,
           TRY_CAST(p_retailprice::VARCHAR AS DECIMAL(12, 2))::DECIMAL(24, 2)
               * TRY_CAST(l_quantity::VARCHAR AS DECIMAL(12, 2)) AS earned
    FROM lineitem
    JOIN part ON l_partkey = p_partkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
    LEFT JOIN nation ON s_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT p_type AS part_type, round(sum(earned), 2) AS revenue,
       round(sum(earned) FILTER (r_name = 'AFRICA'), 2) AS africa,
       round(sum(earned) FILTER (r_name = 'AMERICA'), 2) AS america,
       round(sum(earned) FILTER (r_name = 'ASIA'), 2) AS asia,
       round(sum(earned) FILTER (r_name = 'EUROPE'), 2) AS europe,
       round(sum(earned) FILTER (r_name = 'MIDDLE EAST'), 2) AS middle_east
FROM lines
WHERE earned IS NOT NULL
GROUP BY p_type
