WITH items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.*,
           row_number() OVER (PARTITION BY load_id ORDER BY item_id) AS place
    FROM product_feed
)
SELECT load_id, (place - 1) // coalesce(batch_size, 1000) + 1 AS batch_no,
       min(place) AS first_position, max(place) AS last_position,
       min(item_id) AS first_item_id, max(item_id) AS last_item_id, count(*) AS row_count
FROM items JOIN load_calls USING (load_id)
WHERE coalesce(batch_size, 1000) > 0 GROUP BY ALL
