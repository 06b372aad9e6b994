WITH
-- include plans/stock/stock_records.sql
SELECT row_number() OVER (ORDER BY file_id, entry_no) AS inventory_id, file_id, product_id,
       warehouses_before + warehouse_no AS warehouse_id, quantity, reorder_level, last_updated
FROM stock_records
