SELECT 'es_stations' AS series, 'ES' AS country, category, collected_at AS price_date,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS price_eur,
       NULL AS price_pre_tax_eur, count(*) AS n_products
FROM station_prices
GROUP BY category, collected_at
UNION ALL
SELECT 'eu_bulletin', country, category, week, price_eur, price_pre_tax_eur, 1
FROM bulletin_prices
