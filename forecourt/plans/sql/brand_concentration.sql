WITH brands AS (
    SELECT province, municipality, category, brand, count(*) AS n, sum(mills) AS mills
    FROM newest_prices
    GROUP BY ALL
)
SELECT province, municipality, category, sum(n)::BIGINT AS n_stations, count(*) AS n_brands,
       first(brand ORDER BY n DESC, brand NULLS LAST) AS top_brand,
       sum(n * n) / (sum(n) * sum(n)) AS concentration,
       (round(sum(mills) / sum(n)) / 1000)::DECIMAL(10, 3) AS avg_price_eur
FROM brands
GROUP BY ALL
