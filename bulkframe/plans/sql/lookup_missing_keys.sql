WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM lookup_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
)
SELECT lookup_id, sku, count(*) AS times_asked
FROM keys JOIN calls USING (lookup_id) ANTI JOIN products USING (target_schema, sku)
WHERE target_schema IS NOT NULL GROUP BY ALL
