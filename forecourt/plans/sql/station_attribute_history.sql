WITH kept AS (
    SELECT *, (brand, province, municipality, address, lat, lon) AS attrs
    FROM good_records
    QUALIFY row_number() OVER (PARTITION BY station_id, raw_day ORDER BY file_name DESC, pos DESC) = 1
), starts AS (
    SELECT * FROM kept
    QUALIFY attrs IS DISTINCT FROM lag(attrs) OVER (PARTITION BY station_id ORDER BY raw_day)
)
SELECT station_id, (row_number() OVER versions)::INT AS version,
       raw_day AS valid_from, lead(raw_day) OVER versions AS valid_to,
       brand, province, municipality, address, lat, lon
FROM starts
WINDOW versions AS (PARTITION BY station_id ORDER BY raw_day)
