SELECT lookup_id, count(key_id) AS staged_keys, count(DISTINCT sku) AS distinct_skus,
       count(DISTINCT (sku, category)) FILTER ((sku || category) IS NOT NULL) AS distinct_pairs
FROM lookup_calls LEFT JOIN lookup_keys USING (lookup_id) GROUP BY lookup_id
