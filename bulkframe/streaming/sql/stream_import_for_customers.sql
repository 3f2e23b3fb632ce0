WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
)
SELECT item_id, load_id,
       CASE WHEN submitted_at IS NULL THEN 'no_call'
            WHEN c.target_schema IS NULL THEN 'unknown_customer'
            WHEN product IS NULL THEN 'null_item'
            ELSE 'loaded' END AS disposition,
       CASE WHEN disposition = 'loaded' THEN c.target_schema END AS target_schema,
       product.sku, product.price
FROM product_feed LEFT JOIN calls c USING (load_id)
