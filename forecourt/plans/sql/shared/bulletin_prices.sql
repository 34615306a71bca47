SELECT product_id, external_id, attrs ->> 'country' AS country, category,
       collected_at AS week, price_eur, price_pre_tax_eur
FROM price_snapshots
JOIN products p ON p.id = product_id
WHERE p.source_id IN (SELECT id FROM sources WHERE name = 'eu_bulletin')
