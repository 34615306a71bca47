SELECT province, category, raw_day, count(*) AS n_stations,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS avg_price_eur
FROM day_prices
GROUP BY ALL
