SELECT r.*, replace(field, 'price_', '') AS category, try_cast(number AS DECIMAL(10, 3)) AS price_eur
FROM good_records r
JOIN checked_fields USING (raw_day, file_name, pos)
WHERE field LIKE 'price%' AND number IS NOT NULL
