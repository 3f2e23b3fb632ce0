WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
)
SELECT lookup_id, row_id, id, sku, category, name, price, shipping_city
FROM (SELECT DISTINCT lookup_id, sku FROM keys) JOIN products USING (sku)
WHERE target_schema = 'public'
