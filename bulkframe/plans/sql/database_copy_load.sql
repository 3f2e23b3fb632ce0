WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
)
SELECT load_id, target_schema, count(*) AS affected_rows,
       (count(*) - 1) // coalesce(batch_size, 1000) + 1 AS batches
FROM calls JOIN product_feed USING (load_id)
WHERE target_schema IS NOT NULL AND coalesce(batch_size, 1000) > 0
GROUP BY load_id, target_schema, batch_size HAVING count(product) = count(*)
