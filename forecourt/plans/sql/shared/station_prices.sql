-- Means are taken over mills, whole thousandths of a euro, so that ties round exactly.
SELECT p.*, collected_at, price_eur, price_pre_tax_eur, is_available,
       (price_eur * 1000)::BIGINT AS mills
FROM price_snapshots
JOIN station_products p USING (product_id)
