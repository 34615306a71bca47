SELECT product_id, collected_at, price_eur,
       count(*) OVER one_week AS n_7d,
       (round(avg(mills) OVER one_week) / 1000)::DECIMAL(10, 3) AS mean_7d,
       min(price_eur) OVER month_before AS low_30d,
       max(price_eur) OVER month_before AS high_30d,
       coalesce(price_eur < low_30d, false) AS is_new_low
FROM station_prices
WINDOW one_week AS (
    PARTITION BY product_id ORDER BY collected_at RANGE INTERVAL 6 DAY PRECEDING
), month_before AS (
    PARTITION BY product_id ORDER BY collected_at
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
