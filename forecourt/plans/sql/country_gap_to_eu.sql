SELECT c.week, c.category, c.country, c.price_eur,
       rank() OVER (PARTITION BY c.week, c.category ORDER BY c.price_eur)::INT AS price_rank,
       c.price_eur - eu.price_eur AS gap_eur,
       c.price_pre_tax_eur - eu.price_pre_tax_eur AS pre_tax_gap_eur,
       gap_eur - pre_tax_gap_eur AS tax_gap_eur
FROM bulletin_prices c
LEFT JOIN bulletin_prices eu ON eu.country = 'EU' AND eu.week = c.week AND eu.category = c.category
WHERE c.country <> 'EU'
