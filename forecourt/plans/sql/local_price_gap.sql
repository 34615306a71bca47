WITH priced AS (
    SELECT * FROM newest_prices WHERE price_eur > 0 AND located
), rivals AS (
    SELECT n.product_id, category, price_eur AS rival_price, mills AS rival_mills
    FROM nearby_products n
    JOIN priced ON priced.product_id = other_id
)
SELECT product_id, category, price_eur, count(rival_price) AS n_rivals,
       count(*) FILTER (rival_price < price_eur) AS n_cheaper, min(rival_price) AS rival_min,
       (round(avg(rival_mills)) / 1000)::DECIMAL(10, 3) AS rival_mean,
       price_eur - rival_mean AS gap_eur
FROM priced
LEFT JOIN rivals USING (product_id, category)
GROUP BY product_id, category, price_eur
