SELECT week, b.category, b.price_eur AS bulletin_price, count(*) AS n_prices,
       count(DISTINCT collected_at) AS n_days,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS station_mean,
       station_mean - b.price_eur AS gap_eur
FROM bulletin_prices b
JOIN station_prices s ON s.category = b.category AND collected_at BETWEEN week AND week + 6
WHERE country = 'ES'
GROUP BY week, b.category, b.price_eur
