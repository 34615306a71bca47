SELECT station_id, category, raw_day AS first_day, price_eur AS first_price, brand,
       CASE WHEN station_id IN (SELECT station_id FROM stations) THEN 'new_fuel'
            ELSE 'new_station' END AS kind
FROM day_prices
ANTI JOIN station_products USING (external_id)
QUALIFY raw_day = min(raw_day) OVER (PARTITION BY station_id, category)
