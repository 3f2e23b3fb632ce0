WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM lookup_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE (sku || category) IS NULL)
),
wanted AS (
    SELECT DISTINCT lookup_id, target_schema, sku, category FROM keys JOIN calls USING (lookup_id)
)
SELECT lookup_id, row_id, target_schema, id, sku, category, name, price
FROM wanted JOIN products USING (target_schema, sku, category)
