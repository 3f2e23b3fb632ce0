WITH typed AS (
    SELECT lookup_id, sku,
           CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]{1,16}(\.[0-9]{1,20})?')
                THEN try_cast(price_text AS DECIMAL(38, 20))::DECIMAL(19, 2) END AS price
    FROM lookup_keys
),
keys AS (
    SELECT * FROM typed
    WHERE lookup_id NOT IN (SELECT lookup_id FROM typed WHERE sku IS NULL OR price IS NULL)
)
SELECT row_id, target_schema, sku, name, price FROM products SEMI JOIN keys USING (sku, price)
