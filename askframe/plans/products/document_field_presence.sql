WITH
-- include plans/products/feed_documents.sql
, paths AS (
    SELECT unnest(['id', 'price', 'tags', 'brand', 'discount', 'dimensions', 'dimensions.weight_g']) AS path
)
SELECT path, count(doc) FILTER (json_type(doc, '$.' || path) IS NULL) AS absent_count,
       count(doc) FILTER (json_type(doc, '$.' || path) = 'NULL') AS null_count,
       count(doc) FILTER (json_type(doc, '$.' || path) <> 'NULL') AS value_count
FROM paths LEFT JOIN (FROM feed_documents WHERE json_type(doc) = 'OBJECT') ON true
GROUP BY path
