WITH items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
)
SELECT item_id, id, sku, category, name, price, status,
       CASE WHEN priority = 'HIGH' THEN 9 WHEN priority IS NOT NULL THEN 1 END AS priority,
       shipping.city AS shipping_city,
       shipping.geo.latitude AS shipping_geo_latitude,
       shipping.geo.longitude AS shipping_geo_longitude,
       maker.id AS maker_id, created_at
FROM items WHERE NOT null_item
