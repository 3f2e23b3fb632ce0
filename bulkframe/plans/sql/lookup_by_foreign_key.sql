WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE maker_id IS NULL)
)
SELECT row_id, target_schema, maker_id, sku, name, price
FROM products SEMI JOIN keys USING (maker_id)
