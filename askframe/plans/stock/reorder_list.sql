WITH
-- include plans/stock/stock_records.sql
SELECT file_id, entry_no, row_number() OVER (ORDER BY quantity::BIGINT - reorder_level, file_id, entry_no) AS position,
       product_id, warehouse_name, quantity, reorder_level, reorder_level::BIGINT - quantity AS shortfall
FROM stock_records
WHERE in_active_warehouse AND quantity < reorder_level
