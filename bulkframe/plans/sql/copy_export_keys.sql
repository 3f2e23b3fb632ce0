WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE (sku || name) IS NULL)
)
SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY key_id) AS key_position,
    array_to_string(list_transform([sku, name], lambda v: CASE
        WHEN v IS NULL THEN '\N'
        WHEN v IN ('', '\.') OR regexp_matches(v, '\\N|[,"\r\n]')
            THEN '"' || replace(v, '"', '""') || '"'
        ELSE v END), ',') AS line
FROM keys
