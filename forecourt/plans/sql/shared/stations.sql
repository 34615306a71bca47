SELECT * FROM station_products
QUALIFY product_id = max(product_id) OVER (PARTITION BY station_id)
