WITH
-- include plans/products/current_products.sql
SELECT category, id, variant_no::INT AS variant_no, name, price,
       CASE WHEN json_type(v, 'sku') = 'VARCHAR' THEN v ->> 'sku' END AS sku,
       CASE WHEN json_type(v, 'color') = 'VARCHAR' THEN v ->> 'color' END AS color,
       CASE WHEN json_type(v, 'size') = 'VARCHAR' THEN v ->> 'size' END AS size
FROM (SELECT *, unnest(variants) AS v, generate_subscripts(variants, 1) AS variant_no FROM current_products)
