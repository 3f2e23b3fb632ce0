SELECT item_id, load_id, product.id, product.sku, product.category, product.name, product.price,
       product.shipping.city AS shipping_city
FROM product_feed WHERE product IS NOT NULL
