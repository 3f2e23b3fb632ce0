WITH calls AS (
    SELECT c.*, CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS target_schema
    FROM load_calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.*,
           row_number() OVER (PARTITION BY load_id ORDER BY item_id) AS place
    FROM product_feed
),
faults AS (
    SELECT load_id, place, CASE
        WHEN null_item THEN 'null_item'
        WHEN (id || sku || category || name) IS NULL OR price IS NULL THEN '23502'
        WHEN price <= 0 THEN '23514'
        WHEN place > min(place) OVER (PARTITION BY load_id, id)
          OR place > min(place) OVER (PARTITION BY load_id, sku)
          OR EXISTS (FROM products p WHERE p.target_schema = c.target_schema AND p.id = i.id)
          OR EXISTS (FROM products p WHERE p.target_schema = c.target_schema AND p.sku = i.sku)
            THEN '23505'
        WHEN maker.id IS NOT NULL AND maker.id NOT IN (SELECT maker_id FROM makers) THEN '23503'
    END AS fault
    FROM items i JOIN calls c USING (load_id)
),
loads AS (
    SELECT load_id, count(*) AS n, min(place) FILTER (fault IS NOT NULL) AS place,
           arg_min(fault, place) FILTER (fault IS NOT NULL) AS fault
    FROM faults GROUP BY load_id
)
SELECT load_id,
       CASE WHEN target_schema IS NULL THEN 'unknown_customer'
            ELSE coalesce(fault, 'committed') END AS outcome,
       CASE WHEN outcome = fault THEN place END AS error_position,
       CASE WHEN outcome = 'committed' THEN coalesce(n, 0) ELSE 0 END AS rows_kept
FROM calls LEFT JOIN loads USING (load_id)
