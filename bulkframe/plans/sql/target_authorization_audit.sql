WITH calls AS (
    SELECT 'insert' AS operation, load_id AS call_id, customer, mapped_schema, runtime_target
    FROM load_calls
    UNION ALL
    SELECT 'lookup', lookup_id, customer, mapped_schema, runtime_target FROM lookup_calls
)
SELECT operation, call_id,
       CASE WHEN c.customer IS NULL THEN 'public' ELSE r.target_schema END AS allowed_schema,
       coalesce(runtime_target.schema_name, mapped_schema) AS asked_schema,
       CASE WHEN allowed_schema IS NULL THEN 'unknown_customer'
            WHEN asked_schema <> allowed_schema THEN 'forbidden'
            ELSE 'allowed' END AS verdict
FROM calls c LEFT JOIN tenant_routes r ON r.customer = c.customer
