SELECT item_id,
       CASE WHEN product.status IN ('ACTIVE', 'DISABLED') THEN product.status END AS status_name,
       CASE product.status WHEN 'ACTIVE' THEN 0 WHEN 'DISABLED' THEN 1 END AS status_ordinal,
       status_name[1] AS status_letter,
       CASE product.status WHEN 'ACTIVE' THEN 1 WHEN 'DISABLED' THEN 7 END AS status_code,
       CASE product.priority WHEN 'LOW' THEN 0 WHEN 'HIGH' THEN 1 END AS priority_ordinal,
       (product.status IS NOT NULL AND status_name IS NULL)
           OR (product.priority IS NOT NULL AND priority_ordinal IS NULL) AS undeclared
FROM product_feed WHERE product IS NOT NULL
