WITH dated AS (
    SELECT DISTINCT o.category, raw_day, o.station_id, file_name, pos,
           (price_eur * 1000)::BIGINT AS mills, make_timestamp(epoch_us(landed_at))::DATE AS known_from
    FROM offers o
    JOIN station_records USING (raw_day, file_name, pos)
), standing AS (
    SELECT category, raw_day, known_on, mills
    FROM (SELECT DISTINCT category, raw_day, known_from AS known_on FROM dated)
    JOIN dated USING (category, raw_day)
    WHERE known_from <= known_on
    QUALIFY row_number() OVER (
        PARTITION BY category, raw_day, known_on, station_id ORDER BY file_name DESC, pos DESC
    ) = 1
)
SELECT category, raw_day, known_on, count(*) AS n_stations,
       (round(avg(mills)) / 1000)::DECIMAL(10, 3) AS avg_price_eur,
       avg_price_eur - lag(avg_price_eur) OVER (PARTITION BY category, raw_day ORDER BY known_on)
           AS revision_eur
FROM standing
GROUP BY category, raw_day, known_on
