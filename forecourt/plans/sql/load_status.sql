WITH checked AS (
    SELECT * FROM (SELECT * FROM named_runs ORDER BY run_id DESC LIMIT 8)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source)
)
SELECT (SELECT count(*) FROM stations) AS n_stations,
       (SELECT count(*) FROM price_snapshots) AS n_points,
       (SELECT count(DISTINCT collected_at) FROM station_prices) AS n_days,
       coalesce(bool_and(
           status = 'ok' AND started_at > TIMESTAMPTZ '2026-01-02 00:00:00+00' - INTERVAL 72 HOUR
       ), false) AS healthy
FROM checked
