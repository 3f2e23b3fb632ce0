WITH keys AS (
    SELECT * FROM lookup_keys
    WHERE lookup_id NOT IN (SELECT lookup_id FROM lookup_keys WHERE sku IS NULL)
),
found AS (
    SELECT *, CASE WHEN coalesce(shipping_geo_latitude, shipping_geo_longitude) IS NOT NULL
        THEN {'latitude': shipping_geo_latitude, 'longitude': shipping_geo_longitude} END AS geo
    FROM products SEMI JOIN keys USING (sku)
)
SELECT row_id, id, sku, name, price, status,
       CASE WHEN priority = 9 THEN 'HIGH' WHEN priority IS NOT NULL THEN 'LOW' END AS priority,
       CASE WHEN shipping_city IS NOT NULL OR geo IS NOT NULL
            THEN {'city': shipping_city, 'geo': geo} END AS shipping,
       CASE WHEN maker_id IS NOT NULL THEN {'id': maker_id} END AS maker
FROM found
