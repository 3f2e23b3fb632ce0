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
),
schemas AS (
    SELECT target_schema FROM tenant_routes
    UNION SELECT target_schema FROM products
    UNION SELECT 'public'
),
earlier AS (
    SELECT target_schema, count(*) AS stored FROM products GROUP BY ALL
),
inserted AS (
    SELECT target_schema, count(*) AS reported, count(*) FILTER (rolled_back) AS undone
    FROM routed JOIN load_calls USING (load_id) GROUP BY ALL
)
SELECT target_schema,
       coalesce(stored, 0) AS rows_before,
       coalesce(reported, 0) AS rows_reported,
       coalesce(undone, 0) AS rows_rolled_back,
       rows_before + rows_reported - rows_rolled_back AS rows_after
FROM schemas LEFT JOIN earlier USING (target_schema) LEFT JOIN inserted USING (target_schema)
