SELECT * FROM statements
WHERE price_eur IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, category, week ORDER BY raw_day DESC, file_name DESC
) = 1
