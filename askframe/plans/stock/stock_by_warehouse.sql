WITH
-- include plans/stock/stock_records.sql
SELECT file_id, warehouse_no, warehouse_name, count(*) AS record_count, sum(quantity)::BIGINT AS total_units
FROM stock_records
WHERE in_active_warehouse
GROUP BY ALL
