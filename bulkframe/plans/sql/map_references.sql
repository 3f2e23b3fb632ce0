SELECT item_id, product.sku, product.maker.id AS maker_id,
       product.depot.id.region AS depot_region, product.depot.id.local_no AS depot_local_no
FROM product_feed WHERE product IS NOT NULL
