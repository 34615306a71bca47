SELECT category, collected_at AS price_date,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS price_eur, count(*) AS n_products
FROM station_prices
GROUP BY category, collected_at
