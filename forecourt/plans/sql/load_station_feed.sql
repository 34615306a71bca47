SELECT * EXCLUDE (category) FROM loaded_station_prices
