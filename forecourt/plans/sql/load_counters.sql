SELECT raw_day, file_name,
       count(price_eur) AS items_ok, count(*) - count(price_eur) AS items_failed
FROM statements
GROUP BY ALL
