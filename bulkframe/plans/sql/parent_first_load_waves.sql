WITH RECURSIVE placed AS (
    SELECT maker_id,
           CASE WHEN parent_id IS NULL THEN 'loadable' ELSE 'missing_ancestor' END AS verdict,
           CASE WHEN parent_id IS NULL THEN 1 END AS wave
    FROM makers WHERE parent_id IS NULL OR parent_id NOT IN (SELECT maker_id FROM makers)
    UNION ALL
    SELECT m.maker_id, verdict, wave + 1 FROM placed p JOIN makers m ON m.parent_id = p.maker_id
)
SELECT maker_id, parent_id, coalesce(verdict, 'cycle') AS verdict, wave
FROM makers LEFT JOIN placed USING (maker_id)
