WITH schemas AS (
    SELECT target_schema FROM tenant_routes
    UNION SELECT target_schema FROM products
    UNION SELECT 'public'
)
SELECT target_schema,
       (SELECT count(*) FROM tenant_routes r WHERE r.target_schema = s.target_schema) AS customers,
       (SELECT count(*) FROM products p WHERE p.target_schema = s.target_schema) AS row_count
FROM schemas s
