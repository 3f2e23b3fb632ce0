WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
routed AS (
    SELECT target_schema, items.* FROM items JOIN calls USING (load_id)
    WHERE target_schema IS NOT NULL AND load_id NOT IN (SELECT load_id FROM items WHERE null_item)
)
SELECT target_schema, load_id, item_id, id, sku, category, name, price FROM routed
