SELECT raw_day, file_name, content,
       CASE WHEN file_name GLOB 'fuel_es*.json.gz' THEN 'fuel_es'
            WHEN file_name GLOB 'eu_bulletin_history*.xlsx' THEN 'eu_bulletin' END AS source
FROM raw_files
WHERE source IS NOT NULL
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY raw_day, file_name)
