SELECT source, run_id, started_at, status, items_ok, items_failed,
       CASE WHEN started_at <= TIMESTAMPTZ '2026-01-02 00:00:00+00' - INTERVAL 72 HOUR THEN 'stale'
            WHEN status = 'ok' THEN 'healthy'
            ELSE 'not_ok' END AS state
FROM (SELECT * FROM named_runs ORDER BY run_id DESC LIMIT 8)
QUALIFY run_id = max(run_id) OVER (PARTITION BY source)
