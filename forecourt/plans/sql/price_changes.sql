SELECT product_id, collected_at, category, brand,
       lag(collected_at) OVER history AS previous_date,
       lag(price_eur) OVER history AS old_price, price_eur AS new_price,
       new_price - old_price AS change_eur
FROM station_prices
WINDOW history AS (PARTITION BY product_id ORDER BY collected_at)
QUALIFY new_price <> old_price
