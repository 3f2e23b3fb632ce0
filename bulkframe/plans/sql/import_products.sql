WITH items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.*,
           row_number() OVER (PARTITION BY load_id ORDER BY item_id) AS place
    FROM product_feed
),
sizes AS (
    SELECT load_id, count(*) AS n, min(place) FILTER (null_item) AS first_null
    FROM items GROUP BY load_id
),
judged AS (
    SELECT load_id, first_null, coalesce(n, 0) AS n, coalesce(batch_size, 1000) AS size,
           CASE WHEN batch_size < 1 THEN 'bad_batch_size'
                WHEN first_null IS NOT NULL THEN 'null_item'
                ELSE 'ok' END AS outcome
    FROM load_calls LEFT JOIN sizes USING (load_id)
)
SELECT load_id, outcome,
       CASE WHEN outcome = 'null_item' THEN first_null END AS error_position,
       CASE WHEN outcome = 'ok' THEN n END AS affected_rows,
       CASE WHEN outcome = 'ok' THEN (n + size - 1) // size END AS batches
FROM judged
