WITH priced AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY collected_at) AS day_no
    FROM station_prices
    WHERE price_eur > 0
), links AS (
    SELECT now.category, now.collected_at AS price_date, count(earlier.mills) AS n_matched,
           coalesce(exp(avg(ln(now.mills / earlier.mills))), 1) AS link
    FROM priced now
    LEFT JOIN priced earlier ON earlier.product_id = now.product_id AND earlier.day_no + 1 = now.day_no
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY price_date) AS price_index
FROM links
