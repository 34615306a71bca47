SELECT * FROM station_prices
QUALIFY collected_at = max(collected_at) OVER ()
