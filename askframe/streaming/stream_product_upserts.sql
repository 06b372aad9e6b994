WITH
-- include plans/products/current_products.sql
SELECT category, id, feed_seq, body FROM current_products
