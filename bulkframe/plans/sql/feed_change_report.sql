WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
kinds AS (
    SELECT DISTINCT load_id, item_id, CASE
        WHEN i.sku IS NULL THEN 'keyless'
        WHEN p.row_id IS NULL THEN 'new'
        WHEN i.category = p.category AND i.name = p.name AND i.price = p.price
         AND i.status IS NOT DISTINCT FROM p.status THEN 'unchanged'
        ELSE 'changed' END AS kind
    FROM items i JOIN calls c USING (load_id)
    LEFT JOIN products p ON p.target_schema = c.target_schema AND p.sku = i.sku
)
SELECT load_id, target_schema,
       count(*) FILTER (kind = 'new') AS new_items,
       count(*) FILTER (kind = 'changed') AS changed_items,
       count(*) FILTER (kind = 'unchanged') AS unchanged_items,
       count(*) FILTER (kind = 'keyless') AS keyless_items
FROM calls LEFT JOIN kinds USING (load_id)
WHERE target_schema IS NOT NULL GROUP BY ALL
