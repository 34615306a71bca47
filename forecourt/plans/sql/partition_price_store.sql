SELECT s.name AS source, date_trunc('month', collected_at)::DATE AS month,
       count(*) AS n_snapshots, count(DISTINCT product_id) AS n_products,
       count(price_pre_tax_eur) AS n_pre_tax, sum(price_eur) AS price_sum
FROM sources s
JOIN products p ON p.source_id = s.id
JOIN price_snapshots ON product_id = p.id
GROUP BY ALL
