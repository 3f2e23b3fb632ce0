SELECT row_id, target_schema, id, sku, category, name, price FROM products
WHERE category IN ('kitchen', 'marine', 'optics', 'Tools', 'furniture')
