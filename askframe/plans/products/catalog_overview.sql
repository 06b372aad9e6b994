WITH
-- include plans/products/current_products.sql
SELECT category, count(*) AS item_count, count(*) FILTER (is_active) AS active_count,
       max(price) FILTER (is_active) AS top_price,
       first(id ORDER BY price DESC, id) FILTER (is_active AND price IS NOT NULL) AS top_id,
       list_sort(list_distinct(flatten(list(if(is_active, coalesce(tags, []), []))))) AS tags
FROM current_products
GROUP BY category
