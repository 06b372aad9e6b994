WITH
-- include plans/products/current_products.sql
SELECT search, category, id, name, price, inventory_count
FROM current_products, (VALUES ('electronics'), ('on_sale'), ('under_50'), ('low_stock')) searches(search)
WHERE is_active AND CASE search
    WHEN 'electronics' THEN category = 'electronics'
    WHEN 'on_sale' THEN list_contains(tags, 'sale')
    WHEN 'under_50' THEN price < 50
    ELSE inventory_count < 10
END
