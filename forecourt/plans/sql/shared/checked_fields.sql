SELECT raw_day, file_name, pos, field, raw_value,
       nullif(replace(regexp_replace(raw_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                      ',', '.'), '') AS number,
       CASE WHEN raw_value IS NULL AND field NOT LIKE 'price%' THEN 'missing'
            WHEN number IS NULL OR NOT (field LIKE 'price%' OR field IN ('lat', 'lon')) THEN NULL
            WHEN NOT regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'not_a_number'
            WHEN field LIKE 'price%' AND try_cast(number AS DECIMAL(10, 3)) IS NULL THEN 'too_large'
       END AS reason
FROM (SELECT DISTINCT * FROM station_records)
UNPIVOT INCLUDE NULLS (raw_value FOR field IN (
    station_id, brand, province, municipality, address, lat, lon, price_g95, price_g98, price_diesel
))
