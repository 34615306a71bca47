WITH branded AS (
    SELECT *, date_trunc('month', raw_day)::DATE AS month,
           arg_max(brand, raw_day) OVER (PARTITION BY station_id, category) AS current_brand
    FROM day_prices
), reported AS (
    SELECT brand, category, month, count(*) AS n, round(avg(mills)) / 1000 AS mean
    FROM branded GROUP BY ALL
), restated AS (
    SELECT current_brand AS brand, category, month, count(*) AS n, round(avg(mills)) / 1000 AS mean
    FROM branded GROUP BY ALL
)
SELECT brand, category, month,
       coalesce(reported.n, 0) AS n_reported, reported.mean::DECIMAL(10, 3) AS avg_reported,
       coalesce(restated.n, 0) AS n_current, restated.mean::DECIMAL(10, 3) AS avg_current
FROM reported FULL JOIN restated USING (brand, category, month)
