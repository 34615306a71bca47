SELECT *, station_id || ':' || category AS external_id, (price_eur * 1000)::BIGINT AS mills
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY station_id, category, raw_day ORDER BY file_name DESC, pos DESC
) = 1
