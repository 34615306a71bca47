WITH RECURSIVE cuts AS (
    SELECT now.product_id, now.collected_at AS cut_date, earlier.price_eur - now.price_eur AS cut_eur
    FROM station_prices now
    JOIN station_prices earlier
      ON earlier.product_id = now.product_id AND earlier.collected_at + 1 = now.collected_at
    WHERE now.category = 'diesel' AND now.located AND cut_eur >= 0.020
), chains AS (
    SELECT *, 0 AS depth, cut_date AS origin_date, product_id AS origin_product_id FROM cuts
    UNION
    SELECT follower.*, depth + 1, origin_date, origin_product_id
    FROM chains
    JOIN nearby_products USING (product_id)
    JOIN cuts follower ON follower.product_id = other_id AND follower.cut_date = chains.cut_date + 1
)
SELECT product_id, cut_date, cut_eur, max(depth) AS depth, min(origin_date) AS origin_date,
       arg_min(origin_product_id, (origin_date, origin_product_id)) AS origin_product_id
FROM chains
GROUP BY product_id, cut_date, cut_eur
