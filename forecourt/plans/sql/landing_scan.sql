WITH days AS (
    SELECT unnest(generate_series(min(raw_day), max(raw_day), INTERVAL 1 DAY))::DATE AS raw_day
    FROM raw_files
)
SELECT raw_day, source, count(file_name) AS n_files,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes, max(file_name) AS last_file
FROM (SELECT raw_day, unnest(['fuel_es', 'eu_bulletin']) AS source FROM days)
LEFT JOIN landed_files USING (raw_day, source)
GROUP BY raw_day, source
