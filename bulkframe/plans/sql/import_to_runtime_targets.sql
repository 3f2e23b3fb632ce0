WITH checked AS (
    SELECT *, CASE
        WHEN runtime_target IS NULL THEN NULL
        WHEN regexp_full_match(coalesce(runtime_target.schema_name, ''), '\s*') THEN 'no_schema'
        WHEN runtime_target.table_name IS DISTINCT FROM 'product' THEN 'wrong_table'
        WHEN mapped_schema <> runtime_target.schema_name THEN 'schema_conflict'
    END AS refusal
    FROM load_calls
),
calls AS (
    SELECT *, CASE WHEN refusal IS NULL
        THEN coalesce(runtime_target.schema_name, mapped_schema, 'public') END AS target_schema
    FROM checked
),
items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.*,
           row_number() OVER (PARTITION BY load_id ORDER BY item_id) AS place
    FROM product_feed
),
sizes AS (
    SELECT load_id, count(*) AS n, min(place) FILTER (null_item) AS first_null
    FROM items GROUP BY load_id
)
SELECT load_id,
       coalesce(refusal, CASE WHEN first_null IS NULL THEN 'ok' ELSE 'null_item' END) AS outcome,
       target_schema,
       CASE WHEN outcome = 'ok' THEN coalesce(n, 0) END AS affected_rows,
       (affected_rows + 999) // 1000 AS batches
FROM calls LEFT JOIN sizes USING (load_id)
