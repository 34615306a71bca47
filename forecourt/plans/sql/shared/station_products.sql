SELECT p.id AS product_id, external_id, split_part(external_id, ':', 1) AS station_id,
       title, category, url, first_seen_at,
       attrs ->> 'brand' AS brand,
       attrs ->> 'province' AS province,
       attrs ->> 'municipality' AS municipality,
       attrs ->> 'address' AS address,
       (attrs ->> 'lat')::DOUBLE AS lat,
       (attrs ->> 'lon')::DOUBLE AS lon,
       coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false) AS located
FROM products p
WHERE source_id IN (SELECT id FROM sources WHERE name = 'fuel_es')
