SELECT item_id, product.sku, product.note, 'database-value' AS origin,
       length(product.sku)::INTEGER AS sku_length
FROM product_feed WHERE product IS NOT NULL
