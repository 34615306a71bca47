SELECT now.country, now.category, now.week, base.week AS base_week,
       now.price_eur - base.price_eur AS change_eur,
       now.price_pre_tax_eur - base.price_pre_tax_eur AS pre_tax_change_eur,
       change_eur - pre_tax_change_eur AS tax_change_eur
FROM bulletin_prices now
JOIN bulletin_prices base
  ON base.product_id = now.product_id AND now.week - base.week BETWEEN 360 AND 368
QUALIFY base.week = max(base.week) OVER (PARTITION BY now.product_id, now.week)
