SELECT country, category, week, raw_day, file_name,
       lag(price_eur) OVER workbooks AS old_price, price_eur AS new_price,
       lag(price_pre_tax_eur) OVER workbooks AS old_pre_tax, price_pre_tax_eur AS new_pre_tax
FROM statements
WHERE price_eur IS NOT NULL
WINDOW workbooks AS (PARTITION BY country, category, week ORDER BY raw_day, file_name)
QUALIFY old_price IS NOT NULL
    AND (old_price <> new_price OR old_pre_tax IS DISTINCT FROM new_pre_tax)
