WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.*,
           row_number() OVER (PARTITION BY load_id ORDER BY item_id) AS place
    FROM product_feed
),
routed AS (
    SELECT target_schema, items.* FROM items JOIN calls USING (load_id)
    WHERE target_schema IS NOT NULL AND NOT null_item
),
checked AS (
    SELECT load_id, place, item_id,
        id IS NULL AS "23502 id",
        sku IS NULL AS "23502 sku",
        category IS NULL AS "23502 category",
        name IS NULL AS "23502 name",
        price IS NULL AS "23502 price",
        price <= 0 AS "23514 price",
        id IS NOT NULL AND place > min(place) OVER (PARTITION BY load_id, id)
            OR EXISTS (FROM products p WHERE p.target_schema = r.target_schema AND p.id = r.id)
            AS "23505 id",
        sku IS NOT NULL AND place > min(place) OVER (PARTITION BY load_id, sku)
            OR EXISTS (FROM products p WHERE p.target_schema = r.target_schema AND p.sku = r.sku)
            AS "23505 sku",
        maker.id IS NOT NULL AND maker.id NOT IN (SELECT maker_id FROM makers) AS "23503 maker_id"
    FROM routed r
)
SELECT load_id, place AS item_position, item_id,
       split_part(rule, ' ', 1) AS sql_state, split_part(rule, ' ', 2) AS column_name
FROM (UNPIVOT checked ON COLUMNS('^23') INTO NAME rule VALUE broken)
WHERE broken
