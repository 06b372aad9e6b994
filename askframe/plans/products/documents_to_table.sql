WITH
-- include plans/products/feed_documents.sql
, cells AS (
    SELECT feed_seq, key AS column_name, value AS cell
    FROM (FROM feed_documents WHERE json_type(doc) = 'OBJECT'), json_each(doc)
    UNION ALL
    SELECT feed_seq, 'value', doc FROM feed_documents WHERE json_type(doc) <> 'OBJECT'
), kinds AS (
    SELECT *, CASE WHEN json_type(cell) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                   WHEN json_type(cell) = 'VARCHAR' THEN 'string'
                   ELSE lower(json_type(cell)) END AS kind
    FROM cells
)
SELECT feed_seq, column_name, kind AS json_type,
       CASE WHEN kind IN ('string', 'boolean') THEN cell ->> '$' END AS text_value,
       CASE WHEN kind = 'number' THEN (cell ->> '$')::DOUBLE END AS number_value,
       CASE kind WHEN 'array' THEN json_array_length(cell) WHEN 'object' THEN len(json_keys(cell)) END::INT
           AS member_count
FROM kinds
WHERE kind <> 'null'
