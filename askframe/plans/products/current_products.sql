-- include plans/products/feed_documents.sql
, current_products AS (
    SELECT doc ->> 'category' AS category, doc ->> 'id' AS id, feed_seq, body, doc,
           CASE WHEN json_type(doc, 'name') = 'VARCHAR' THEN doc ->> 'name' END AS name,
           CASE WHEN json_type(doc, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'price')::DOUBLE END AS price,
           CASE WHEN json_type(doc, 'inventory_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'inventory_count' AS BIGINT) END AS inventory_count,
           CASE WHEN json_type(doc, 'is_active') = 'BOOLEAN' THEN (doc ->> 'is_active') = 'true' END AS is_active,
           CASE WHEN json_type(doc, 'tags') = 'ARRAY'
                THEN [if(json_type(t) = 'VARCHAR', t ->> '$', NULL) FOR t IN json_extract(doc, '$.tags[*]')]
           END AS tags,
           CASE WHEN json_type(doc, 'variants') = 'ARRAY' THEN json_extract(doc, '$.variants[*]') END AS variants
    FROM feed_documents
    WHERE json_type(doc, 'category') = 'VARCHAR' AND json_type(doc, 'id') = 'VARCHAR' AND category <> '' AND id <> ''
    QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY category, id)
)
