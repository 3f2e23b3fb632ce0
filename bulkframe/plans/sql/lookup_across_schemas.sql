WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
),
schemas AS (
    SELECT target_schema FROM tenant_routes
    UNION SELECT target_schema FROM products
    UNION SELECT 'public'
),
found AS (
    SELECT target_schema, sku, count(DISTINCT target_schema) OVER (PARTITION BY sku) AS holders
    FROM products SEMI JOIN keys USING (sku)
)
SELECT target_schema, count(sku) AS found_rows,
       (SELECT count(DISTINCT sku) FROM keys) - count(DISTINCT sku) AS missing_keys,
       count(*) FILTER (holders = 1) AS sole_rows
FROM schemas LEFT JOIN found USING (target_schema) GROUP BY target_schema
