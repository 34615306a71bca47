SELECT raw_day, file_name, pos,
       max(raw_value) FILTER (field = 'station_id') AS station_id,
       max(raw_value) FILTER (field = 'brand') AS brand,
       max(raw_value) FILTER (field = 'province') AS province,
       max(raw_value) FILTER (field = 'municipality') AS municipality,
       max(raw_value) FILTER (field = 'address') AS address,
       try_cast(max(number) FILTER (field = 'lat') AS DOUBLE) AS lat,
       try_cast(max(number) FILTER (field = 'lon') AS DOUBLE) AS lon
FROM checked_fields
GROUP BY raw_day, file_name, pos
HAVING count(reason) = 0
