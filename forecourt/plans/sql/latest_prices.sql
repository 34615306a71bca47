SELECT category, (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS price_eur, collected_at AS price_date
FROM newest_prices
GROUP BY category, collected_at
ORDER BY category
