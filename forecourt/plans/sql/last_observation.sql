SELECT product_id, s.name AS source, external_id,
       max(collected_at) AS last_date,
       arg_max(price_eur, collected_at) AS price_eur,
       max(collected_at) FILTER (price_pre_tax_eur IS NOT NULL) AS pre_tax_date,
       arg_max(price_pre_tax_eur, collected_at) FILTER (price_pre_tax_eur IS NOT NULL)
           AS price_pre_tax_eur
FROM sources s
JOIN products p ON p.source_id = s.id
JOIN price_snapshots ON product_id = p.id
GROUP BY product_id, s.name, external_id
