WITH checked AS (
    SELECT *, CASE
        WHEN runtime_target IS NULL THEN NULL
        WHEN regexp_full_match(coalesce(runtime_target.schema_name, ''), '\s*') THEN 'no_schema'
        WHEN runtime_target.table_name IS DISTINCT FROM 'product' THEN 'wrong_table'
        WHEN mapped_schema <> runtime_target.schema_name THEN 'schema_conflict'
    END AS refusal
    FROM lookup_calls
),
calls AS (
    SELECT *, CASE WHEN refusal IS NULL
        THEN coalesce(runtime_target.schema_name, mapped_schema, 'public') END AS target_schema
    FROM checked
),
answers AS (
    SELECT lookup_id, bool_or(k.sku IS NULL) AS null_key, count(DISTINCT row_id) AS n
    FROM lookup_keys k JOIN calls c USING (lookup_id)
    LEFT JOIN products p ON p.target_schema = c.target_schema AND p.sku = k.sku
    GROUP BY lookup_id
)
SELECT lookup_id,
       coalesce(refusal, CASE WHEN null_key THEN 'null_key' ELSE 'ok' END) AS outcome,
       target_schema,
       CASE WHEN outcome = 'ok' THEN coalesce(n, 0) END AS found_rows
FROM calls LEFT JOIN answers USING (lookup_id)
