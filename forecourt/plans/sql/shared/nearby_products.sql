-- Pairs of different located products within 5 km, which is 0.045 degrees of latitude.
SELECT a.product_id, b.product_id AS other_id,
       2 * 6371000 * asin(least(1, sqrt(abs(
           sin(radians(a.lat - b.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2
       )))) AS distance_m
FROM station_products a
JOIN station_products b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
WHERE a.located AND b.located AND a.product_id <> b.product_id AND distance_m <= 5000
