SELECT collected_at, category, count(*) AS n_snapshots,
       count(DISTINCT external_id) AS n_products, sum(price_eur) AS price_sum
FROM loaded_station_prices
GROUP BY ALL
