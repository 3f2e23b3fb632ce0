WITH items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY item_id) AS item_position,
        regexp_replace(strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S.%f'),
                       '\.000000$|000$', '') || 'Z' AS instant
    FROM items WHERE NOT null_item
)
SELECT item_position, (item_position + 999) // 1000 AS batch_no, item_id,
    array_to_string(list_transform([id, sku, name, price::VARCHAR, instant], lambda v: CASE
        WHEN v IS NULL THEN '\N'
        WHEN v IN ('', '\.') OR regexp_matches(v, '\\N|[,"\r\n]')
            THEN '"' || replace(v, '"', '""') || '"'
        ELSE v END), ',') AS line
FROM numbered
