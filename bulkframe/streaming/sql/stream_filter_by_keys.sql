WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
)
SELECT item_id, load_id, product.sku, product.name, product.price
FROM product_feed WHERE product.sku IN (SELECT sku FROM keys)
