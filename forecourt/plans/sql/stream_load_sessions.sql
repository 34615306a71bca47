WITH paused AS (
    SELECT *, epoch_us(started_at)
              - epoch_us(lag(started_at) OVER (PARTITION BY source ORDER BY started_at)) AS pause
    FROM named_runs
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY source ORDER BY started_at)
                  AS session_no
    FROM paused
)
SELECT source, min(started_at) AS first_start, max(started_at) AS last_start,
       max(finished_at) AS last_finish, count(*) AS n_runs,
       count(*) FILTER (status <> 'ok') AS n_not_ok, sum(items_ok)::BIGINT AS items_ok
FROM numbered
GROUP BY source, session_no
