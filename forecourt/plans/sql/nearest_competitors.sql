WITH pairs AS (
    SELECT a.station_id, b.station_id AS competitor_id,
           round(2 * 6371000 * asin(least(1, sqrt(abs(
               sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2
           )))))::BIGINT AS distance_m
    FROM stations a
    JOIN stations b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE a.located AND b.located AND a.station_id <> b.station_id
      AND coalesce(a.brand <> b.brand, true)
)
SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY distance_m, competitor_id)::INT AS place,
       competitor_id, distance_m
FROM pairs
WHERE distance_m <= 10000
QUALIFY place <= 5
