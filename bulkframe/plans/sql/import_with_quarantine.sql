WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT DISTINCT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
screened AS (
    SELECT item_id, load_id, target_schema, id, sku, CASE
        WHEN submitted_at IS NULL THEN 'no_call'
        WHEN target_schema IS NULL THEN 'unknown_customer'
        WHEN null_item THEN 'null_item'
        WHEN (id || sku || category || name) IS NULL OR price IS NULL THEN '23502'
        WHEN price <= 0 THEN '23514'
        WHEN maker.id IS NOT NULL AND maker.id NOT IN (SELECT maker_id FROM makers) THEN '23503'
    END AS fault
    FROM items LEFT JOIN calls USING (load_id)
)
SELECT item_id, load_id, target_schema, coalesce(fault, CASE
    WHEN item_id > min(item_id) OVER (PARTITION BY fault, target_schema, id)
      OR item_id > min(item_id) OVER (PARTITION BY fault, target_schema, sku)
      OR EXISTS (FROM products p WHERE p.target_schema = s.target_schema AND p.id = s.id)
      OR EXISTS (FROM products p WHERE p.target_schema = s.target_schema AND p.sku = s.sku)
        THEN '23505'
    ELSE 'loaded' END) AS disposition
FROM screened s
