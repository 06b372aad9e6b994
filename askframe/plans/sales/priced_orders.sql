priced_orders AS (
    SELECT *, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS amount FROM orders
)
