WITH RECURSIVE keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE maker_id IS NULL)
),
reached AS (
    SELECT maker_id AS wanted_id, maker_id, parent_id, name, [maker_id] AS path
    FROM makers SEMI JOIN keys USING (maker_id)
    UNION ALL
    SELECT wanted_id, m.maker_id, m.parent_id, m.name, list_append(path, m.maker_id)
    FROM reached r JOIN makers m ON m.maker_id = r.parent_id
    WHERE NOT list_contains(path, m.maker_id)
)
SELECT wanted_id, maker_id, name, (len(path) - 1)::INTEGER AS hops FROM reached
