WITH dated AS (
    SELECT *, make_timestamp(epoch_us(started_at)) AS utc_start FROM runs
), days AS (
    SELECT unnest(generate_series(min(utc_start)::DATE, max(utc_start)::DATE, INTERVAL 1 DAY))::DATE
               AS check_date
    FROM dated
)
SELECT s.name AS source, check_date, r.id AS run_id, status,
       CASE WHEN r.id IS NULL THEN 'no_runs'
            WHEN utc_start <= check_date + 1 - INTERVAL 72 HOUR THEN 'stale'
            WHEN status = 'ok' THEN 'healthy'
            ELSE 'not_ok' END AS state
FROM sources s
JOIN days ON true
LEFT JOIN dated r ON r.source_id = s.id AND utc_start::DATE <= check_date
QUALIFY row_number() OVER (PARTITION BY s.id, check_date ORDER BY r.id DESC) = 1
