WITH keys AS (
    SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY key_id) AS place,
           CASE WHEN sku IS NULL THEN 'sku'
                WHEN category IS NULL THEN 'category'
                WHEN name IS NULL THEN 'name' END AS bad
    FROM lookup_keys
)
SELECT lookup_id, min(place) FILTER (bad IS NOT NULL) AS key_position,
       arg_min(bad, place) FILTER (bad IS NOT NULL) AS column_name,
       count(bad) AS bad_keys, count(*) AS staged_keys
FROM keys GROUP BY lookup_id HAVING count(bad) > 0
