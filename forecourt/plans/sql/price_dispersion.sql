WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY province, category, collected_at) AS n,
           count(*) OVER (PARTITION BY province, category, collected_at ORDER BY price_eur) AS through
    FROM station_prices
)
SELECT province, category, collected_at AS price_date, count(*) AS n_prices,
       min(price_eur) FILTER (10 * through >= n) AS p10,
       min(price_eur) FILTER (2 * through >= n) AS p50,
       min(price_eur) FILTER (10 * through >= 9 * n) AS p90,
       p90 - p10 AS spread_eur
FROM ranked
GROUP BY province, category, collected_at
