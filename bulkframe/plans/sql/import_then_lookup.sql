WITH load_schemas AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM lookup_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
),
stored AS (
    SELECT target_schema, 'stored' AS origin, id, sku, price FROM products
    UNION ALL
    SELECT target_schema, 'imported', id, sku, price FROM items JOIN load_schemas USING (load_id)
    WHERE load_id NOT IN (SELECT load_id FROM items WHERE null_item)
)
SELECT lookup_id, target_schema, origin, id, sku, price
FROM (SELECT DISTINCT lookup_id, target_schema, sku FROM keys JOIN calls USING (lookup_id))
JOIN stored USING (target_schema, sku)
