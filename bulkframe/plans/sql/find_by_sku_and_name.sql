WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE (sku || name) IS NULL)
)
SELECT row_id, target_schema, id, sku, name, price, created_at
FROM products SEMI JOIN keys USING (sku, name)
