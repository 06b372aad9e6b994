-- include plans/stock/stock_documents.sql
, stock_entries AS (
    SELECT file_id, warehouses, warehouses_before, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(doc, '$.inventory[*]') AS listed FROM stock_documents)
), typed_stock AS (
    SELECT *, e ->> 'product_id' AS product_id,
           CASE WHEN json_type(e, 'warehouse_id') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'warehouse_id' AS INT) END
               AS warehouse_no,
           CASE WHEN json_type(e, 'quantity') IS NULL THEN 0
                WHEN json_type(e, 'quantity') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'quantity' AS INT) END AS quantity,
           CASE WHEN json_type(e, 'reorder_level') IS NULL THEN 10
                WHEN json_type(e, 'reorder_level') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'reorder_level' AS INT) END
               AS reorder_level,
           CASE WHEN json_type(e, 'last_updated') IS NULL THEN TIMESTAMP '2026-01-01'
                WHEN regexp_full_match(e ->> 'last_updated', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
                THEN try_strptime((e ->> 'last_updated')[:19], '%Y-%m-%dT%H:%M:%S') END AS last_updated
    FROM stock_entries
), stock_records AS (
    SELECT *, warehouse_no IS NOT NULL AND coalesce(warehouses[warehouse_no] -> 'is_active', 'true') = 'true'
                  AND json_type(warehouses[warehouse_no], 'is_active') IS DISTINCT FROM 'NULL' AS in_active_warehouse,
           CASE WHEN json_type(warehouses[warehouse_no], 'name') = 'VARCHAR' THEN warehouses[warehouse_no] ->> 'name'
           END AS warehouse_name
    FROM typed_stock
    WHERE json_type(e, 'product_id') = 'VARCHAR' AND quantity IS NOT NULL AND reorder_level IS NOT NULL
      AND ((e ->> 'warehouse_id') IS NULL OR warehouse_no BETWEEN 1 AND len(warehouses))
      AND ((e ->> 'last_updated') IS NULL OR last_updated IS NOT NULL)
)
