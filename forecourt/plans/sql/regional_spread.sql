SELECT dimension, name, category, collected_at AS price_date,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS avg_price_eur,
       min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur, count(*) AS n_stations
FROM station_prices UNPIVOT INCLUDE NULLS (name FOR dimension IN (province, brand))
GROUP BY ALL
