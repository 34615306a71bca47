SELECT product_id, collected_at + age AS price_date, price_eur,
       collected_at AS observed_at, age > 0 AS is_filled
FROM (SELECT *, unnest([0, 1, 2]) AS age FROM station_prices)
WHERE price_date <= (SELECT max(collected_at) FROM station_prices)
QUALIFY age = min(age) OVER (PARTITION BY product_id, price_date)
