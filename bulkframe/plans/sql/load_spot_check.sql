WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
routed AS (
    SELECT target_schema, items.* FROM items JOIN calls USING (load_id)
    WHERE target_schema IS NOT NULL AND id IS NOT NULL
),
spots AS (
    SELECT 'first' AS spot, * FROM routed QUALIFY item_id = min(item_id) OVER (PARTITION BY load_id)
    UNION ALL
    SELECT 'last', * FROM routed QUALIFY item_id = max(item_id) OVER (PARTITION BY load_id)
)
SELECT load_id, spot, item_id, CASE
    WHEN count(p.row_id) = 0 THEN 'missing'
    WHEN bool_or(s.sku = p.sku AND s.category = p.category AND s.name = p.name
                 AND s.price = p.price AND s.created_at = p.created_at
                 AND s.shipping.city IS NOT DISTINCT FROM p.shipping_city) THEN 'equal'
    ELSE 'different' END AS verdict
FROM spots s LEFT JOIN products p USING (target_schema, id)
GROUP BY load_id, spot, item_id
