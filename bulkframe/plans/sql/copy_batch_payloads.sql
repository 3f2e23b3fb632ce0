WITH items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.*,
           row_number() OVER (PARTITION BY load_id ORDER BY item_id) AS place
    FROM product_feed
),
lines AS (
    SELECT load_id, place, (place - 1) // coalesce(batch_size, 1000) + 1 AS batch_no,
        [id, sku, category, name, price::VARCHAR, shipping.city] AS texts,
        array_to_string(list_transform(texts, lambda v: CASE
            WHEN v IS NULL THEN '\N'
            WHEN v IN ('', '\.') OR regexp_matches(v, '\\N|[,"\r\n]')
                THEN '"' || replace(v, '"', '""') || '"'
            ELSE v END), ',') AS line
    FROM items JOIN load_calls USING (load_id)
    WHERE coalesce(batch_size, 1000) > 0
      AND load_id NOT IN (SELECT load_id FROM items WHERE null_item)
)
SELECT load_id, batch_no, count(*) AS row_count, sum(strlen(line) + 1)::BIGINT AS payload_bytes,
       string_agg(line || chr(10), '' ORDER BY place) AS payload
FROM lines GROUP BY load_id, batch_no
