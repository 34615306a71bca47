WITH provinces AS (
    SELECT province AS name, (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS avg_price_eur,
           count(*) AS n_stations
    FROM newest_prices
    WHERE category = 'g95'
    GROUP BY province
), ranked AS (
    SELECT row_number() OVER (ORDER BY avg_price_eur, name NULLS LAST)::INT AS place, *
    FROM provinces
)
SELECT 'cheapest' AS side, * FROM ranked WHERE place <= 5
UNION ALL
SELECT 'dearest', * FROM ranked WHERE place > (SELECT count(*) - 5 FROM ranked)
ORDER BY side, place
