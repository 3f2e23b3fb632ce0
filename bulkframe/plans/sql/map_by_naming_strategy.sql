WITH items AS (
    SELECT load_id, item_id, product IS NULL AS null_item, product.* FROM product_feed
),
counted AS (
    SELECT count(*) AS n,
        ['id', 'sku', 'category', 'name', 'price', 'status', 'priority',
         'shipping.city', 'shipping.geo.latitude', 'shipping.geo.longitude',
         'maker.id', 'depot.id.region', 'depot.id.local_no', 'note', 'created_at'] AS paths,
        [count(id), count(sku), count(category), count(name), count(price), count(status),
         count(priority), count(shipping.city), count(shipping.geo.latitude),
         count(shipping.geo.longitude), count(maker.id), count(depot.id.region),
         count(depot.id.local_no), count(note), count(created_at)] AS filled
    FROM items WHERE NOT null_item
)
SELECT generate_subscripts(paths, 1)::INTEGER AS column_no, unnest(paths) AS source_path,
       'x_' || replace(unnest(paths), '.', '_') AS column_name,
       unnest(filled) AS filled_rows, n - unnest(filled) AS null_rows
FROM counted
