WITH levels AS (
    SELECT product_id, category, collected_at,
           mills / avg(mills) OVER (PARTITION BY category, collected_at) AS level
    FROM station_prices
    WHERE located AND mills > 0
), changes AS (
    SELECT product_id, 'entry' AS event, min(collected_at) AS event_date, category
    FROM levels GROUP BY ALL
    UNION ALL
    SELECT product_id, 'exit', max(collected_at) + 1, category FROM levels GROUP BY ALL
), rivals AS (
    SELECT e.product_id, event,
           avg(level) FILTER (collected_at BETWEEN event_date - 14 AND event_date - 1) AS earlier,
           avg(level) FILTER (collected_at BETWEEN event_date AND event_date + 13) AS later
    FROM changes e
    JOIN nearby_products USING (product_id)
    JOIN levels l ON l.product_id = other_id AND l.category = e.category
    GROUP BY e.product_id, event, other_id
    HAVING earlier IS NOT NULL AND later IS NOT NULL
)
SELECT product_id, event, event_date, category, count(earlier) AS n_rivals,
       avg(earlier) AS level_before, avg(later) AS level_after,
       level_after / level_before AS effect_ratio
FROM changes
LEFT JOIN rivals USING (product_id, event)
WHERE event_date - 14 >= (SELECT min(collected_at) FROM levels)
  AND event_date + 13 <= (SELECT max(collected_at) FROM levels)
GROUP BY product_id, event, event_date, category
