WITH levelled AS (
    SELECT *, avg(price_eur) OVER (
               PARTITION BY province, category, collected_at ORDER BY brand
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           ) AS rival_level
    FROM station_prices
    WHERE brand IS NOT NULL AND province IS NOT NULL
)
SELECT brand, category, count(*) AS n_prices, avg(price_eur) AS own_mean,
       avg(rival_level) AS rival_mean, own_mean / nullif(rival_mean, 0) AS price_ratio
FROM levelled
WHERE rival_level IS NOT NULL
GROUP BY brand, category
