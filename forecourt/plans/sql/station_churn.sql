WITH listed AS (
    SELECT DISTINCT station_id, raw_day, dense_rank() OVER (ORDER BY raw_day) AS day_no,
           min(raw_day) OVER (PARTITION BY station_id) AS first_day
    FROM station_records
    WHERE station_id IS NOT NULL
)
SELECT max(now.raw_day) AS raw_day,
       count(now.station_id) AS n_listed,
       count(*) FILTER (now.raw_day = now.first_day) AS n_new,
       count(*) FILTER (now.raw_day > now.first_day AND earlier.station_id IS NULL) AS n_returned,
       count(*) FILTER (now.station_id IS NULL) AS n_dropped
FROM listed now
FULL JOIN listed earlier ON earlier.station_id = now.station_id AND earlier.day_no + 1 = now.day_no
GROUP BY coalesce(now.day_no, earlier.day_no + 1)
HAVING n_listed > 0
