SELECT station_id, category, raw_day, price_eur, brand, province
FROM day_prices
QUALIFY raw_day = max(raw_day) OVER (PARTITION BY station_id, category)
