WITH published (mart, category, day, price) AS (
    SELECT 'mart_price_history', category, collected_at, (round(avg(mills)) / 1000)::DECIMAL(10, 3)
    FROM station_prices
    GROUP BY category, collected_at
    UNION ALL
    SELECT 'mart_price_history', category, week, price_eur FROM bulletin_prices
    UNION ALL
    SELECT 'mart_regional_spread', category, collected_at, (round(avg(mills)) / 1000)::DECIMAL(10, 3)
    FROM station_prices
    GROUP BY category, collected_at, GROUPING SETS (province, brand)
    UNION ALL
    SELECT 'mart_spain_vs_eu', category, week, price_eur FROM benchmark
)
SELECT mart, category, count(*) AS n_rows, min(day) AS first_date, max(day) AS last_date,
       sum(price) AS price_sum
FROM published
GROUP BY ALL
