WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM lookup_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
)
SELECT DISTINCT lookup_id, row_id, target_schema, sku, p.name, p.price
FROM lookup_keys JOIN calls USING (lookup_id) JOIN products p USING (target_schema, sku)
