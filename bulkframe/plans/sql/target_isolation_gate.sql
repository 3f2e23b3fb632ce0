WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
routed AS (
    SELECT target_schema, items.* FROM items JOIN calls USING (load_id)
    WHERE target_schema IS NOT NULL AND sku IS NOT NULL
),
schemas AS (
    SELECT target_schema FROM tenant_routes
    UNION SELECT 'public'
),
sent AS (
    SELECT target_schema, sku, count(DISTINCT target_schema) OVER (PARTITION BY sku) AS recipients
    FROM routed
)
SELECT target_schema, count(sku) AS sent_rows, count(sku) AS stored_rows, count(sku) AS own_found,
       count(*) FILTER (recipients > 1) AS shared_found
FROM schemas LEFT JOIN sent USING (target_schema) GROUP BY ALL
