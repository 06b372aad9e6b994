WITH
-- include plans/products/current_products.sql
SELECT category, id, feed_seq, name, price, inventory_count, is_active,
       CASE WHEN regexp_full_match(doc ->> 'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(doc ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS created_at,
       len(tags)::INT AS tag_count, len(variants)::INT AS variant_count
FROM current_products
