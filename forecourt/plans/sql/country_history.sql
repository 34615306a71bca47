SELECT week AS price_date,
       max(price_eur) FILTER (category = 'g95') AS g95,
       max(price_eur) FILTER (category = 'diesel') AS diesel
FROM bulletin_prices
WHERE country = 'ES'
GROUP BY week
ORDER BY week
