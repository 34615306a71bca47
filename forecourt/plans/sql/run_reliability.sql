WITH weekly AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(started_at)))::DATE AS week,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM named_runs
), numbered AS (
    SELECT *, count_if(status <> 'failed') OVER (PARTITION BY source, week ORDER BY run_id) AS streak
    FROM weekly
), measured AS (
    SELECT *, count_if(status = 'failed') OVER (PARTITION BY source, week, streak) AS streak_length
    FROM numbered
)
SELECT source, week, count(*) AS n_runs,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'failed') AS n_failed,
       count(*) FILTER (finished_at IS NULL) AS n_unfinished,
       sum(items_ok)::BIGINT AS items_ok, sum(items_failed)::BIGINT AS items_failed,
       max(streak_length)::BIGINT AS longest_failure_streak,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM measured
GROUP BY source, week
