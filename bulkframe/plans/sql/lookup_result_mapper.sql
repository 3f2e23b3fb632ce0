WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM lookup_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
found AS (
    SELECT DISTINCT lookup_id, row_id, p.price, p.category
    FROM lookup_keys JOIN calls USING (lookup_id) JOIN products p USING (target_schema, sku)
)
SELECT lookup_id,
       (SELECT count(*) FROM lookup_keys k WHERE k.lookup_id = c.lookup_id) AS staged_keys,
       count(row_id) AS found_rows,
       coalesce(sum(price), 0)::DECIMAL(38, 2) AS price_total,
       list_sort(list_distinct(list(category))) AS categories
FROM calls c LEFT JOIN found USING (lookup_id)
WHERE target_schema IS NOT NULL
  AND lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
GROUP BY c.lookup_id
