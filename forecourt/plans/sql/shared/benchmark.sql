SELECT week, country, category, price_eur, price_pre_tax_eur,
       (round(((price_eur - price_pre_tax_eur) * 1000000)::BIGINT
              / nullif((price_eur * 1000)::BIGINT, 0)) / 1000)::DECIMAL(14, 3) AS tax_share
FROM bulletin_prices
WHERE country IN ('ES', 'FR', 'PT', 'IT', 'DE', 'EU')
