WITH RECURSIVE neighbours AS (
    SELECT a.station_id, b.station_id AS neighbour_id
    FROM nearby_products n
    JOIN stations a ON a.product_id = n.product_id
    JOIN stations b ON b.product_id = n.other_id
    WHERE distance_m <= 2000
), reached AS (
    SELECT station_id, station_id AS member_id FROM stations
    UNION
    SELECT r.station_id, neighbour_id FROM reached r JOIN neighbours n ON n.station_id = member_id
)
SELECT station_id, min(member_id) AS market_id, count(*) AS n_stations
FROM reached
GROUP BY station_id
