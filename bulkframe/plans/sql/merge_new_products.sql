WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
routed AS (
    SELECT target_schema, items.* FROM items JOIN calls USING (load_id)
    WHERE (target_schema || id || sku || category || name) IS NOT NULL AND price IS NOT NULL
)
SELECT target_schema, sku, item_id, id, category, name, price
FROM routed ANTI JOIN products USING (target_schema, sku)
QUALIFY row_number() OVER (PARTITION BY target_schema, sku ORDER BY item_id) = 1
