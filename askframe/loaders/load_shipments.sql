WITH
-- include plans/stock/stock_documents.sql
, shipments AS (
    SELECT e, warehouses, e ->> 'shipment_type' AS shipment_type, e ->> 'status' AS status,
           TRY_CAST(regexp_extract(e ->> 'scheduled_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS scheduled_date,
           TRY_CAST(regexp_extract(e ->> 'actual_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_date
    FROM (SELECT warehouses, unnest(json_extract(doc, '$.shipments[*]')) AS e FROM stock_documents)
)
SELECT shipment_type, status, count(*) AS shipments, count(actual_date) AS with_actual_date,
       min(scheduled_date) AS first_scheduled, max(scheduled_date) AS last_scheduled
FROM shipments
WHERE shipment_type IN ('inbound', 'outbound') AND status IN ('pending', 'in_transit', 'delivered', 'cancelled')
  AND scheduled_date IS NOT NULL AND (actual_date IS NOT NULL OR coalesce(e ->> 'actual_date', '') = '')
  AND ((e ->> 'warehouse_id') IS NULL OR json_type(e, 'warehouse_id') LIKE '%BIGINT'
       AND TRY_CAST(e ->> 'warehouse_id' AS BIGINT) BETWEEN 1 AND len(warehouses))
GROUP BY ALL
