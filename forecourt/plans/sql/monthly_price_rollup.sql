SELECT month, category,
       ['municipality', 'province', 'all'][1 + grouping(province) + grouping(municipality)] AS level,
       province, municipality, count(*) AS n_prices, count(DISTINCT product_id) AS n_products,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS avg_price_eur,
       min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur
FROM (SELECT *, date_trunc('month', collected_at)::DATE AS month FROM station_prices)
GROUP BY month, category, ROLLUP (province, municipality)
