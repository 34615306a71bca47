SELECT week,
       max(price_eur) FILTER (country = 'ES') AS es,
       max(price_eur) FILTER (country = 'FR') AS fr,
       max(price_eur) FILTER (country = 'DE') AS de,
       max(price_eur) FILTER (country = 'EU') AS eu
FROM (SELECT *, max(week) OVER () AS newest FROM benchmark)
WHERE week >= newest - INTERVAL 3 YEAR AND category = 'g95'
GROUP BY week
HAVING coalesce(es, fr, de, eu) IS NOT NULL
ORDER BY week
