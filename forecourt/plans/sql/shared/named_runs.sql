SELECT r.id AS run_id, s.name AS source, started_at, finished_at, status, items_ok, items_failed
FROM runs r
JOIN sources s ON s.id = r.source_id
