stock_documents AS (
    SELECT file_id, doc, json_extract(doc, '$.warehouses[*]') AS warehouses,
           (sum(len(warehouses)) OVER (ORDER BY file_id) - len(warehouses))::BIGINT AS warehouses_before
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM json_bundles WHERE dataset = 'stock')
    WHERE json_type(doc) = 'OBJECT'
)
