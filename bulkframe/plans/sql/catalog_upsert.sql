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
),
winners AS (
    SELECT * FROM routed
    QUALIFY row_number() OVER (PARTITION BY target_schema, sku ORDER BY item_id DESC) = 1
)
SELECT target_schema, sku, coalesce(p.id, w.id) AS id,
       coalesce(w.category, p.category) AS category,
       coalesce(w.name, p.name) AS name,
       coalesce(w.price, p.price) AS price,
       CASE WHEN p.id IS NULL THEN 'inserted'
            WHEN w.category <> p.category OR w.name <> p.name OR w.price <> p.price THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM products p FULL JOIN winners w USING (target_schema, sku)
