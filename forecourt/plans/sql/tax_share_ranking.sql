SELECT row_number() OVER (ORDER BY tax_share DESC NULLS FIRST, country)::INT AS place,
       country, tax_share
FROM (SELECT * FROM benchmark QUALIFY week = max(week) OVER ())
WHERE category = 'g95'
ORDER BY place
