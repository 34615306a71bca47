SELECT raw_day, file_name, pos, field, raw_value, reason
FROM checked_fields
WHERE reason IS NOT NULL
