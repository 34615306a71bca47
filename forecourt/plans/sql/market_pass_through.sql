WITH priced AS (
    SELECT *, round(avg(mills) OVER (PARTITION BY category, collected_at)) AS market
    FROM station_prices
), observations AS (
    SELECT now.product_id, now.market - earlier.market AS x, now.mills - earlier.mills AS y
    FROM priced now
    JOIN priced earlier
      ON earlier.product_id = now.product_id AND earlier.collected_at + 7 = now.collected_at
)
SELECT product_id, count(*) FILTER (x > 0) AS n_up, count(*) FILTER (x < 0) AS n_down,
       sum(x * y) FILTER (x > 0) / sum(x * x) FILTER (x > 0) AS slope_up,
       sum(x * y) FILTER (x < 0) / sum(x * x) FILTER (x < 0) AS slope_down
FROM observations
GROUP BY product_id
