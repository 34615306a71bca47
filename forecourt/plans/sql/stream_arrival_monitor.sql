SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start,
       count(*) AS n_rows,
       count(DISTINCT (raw_day, file_name, pos)) AS n_records,
       count(DISTINCT (raw_day, file_name)) AS n_files,
       count(DISTINCT (raw_day, file_name, pos))
           FILTER (make_timestamp(epoch_us(landed_at))::DATE > raw_day) AS n_late,
       count(DISTINCT (raw_day, file_name, pos)) FILTER (good.station_id IS NULL) AS n_bad
FROM station_records
LEFT JOIN good_records good USING (raw_day, file_name, pos)
GROUP BY window_start
