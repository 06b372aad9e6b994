SELECT row_number() OVER (ORDER BY count(*) DESC, p_brand)::INT AS position, p_brand AS brand, count(*) AS lines_sold
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_brand IS NOT NULL
GROUP BY p_brand
QUALIFY position <= 10
