SELECT coalesce(s.external_id, d.external_id) AS external_id,
       coalesce(s.category, d.category) AS category,
       coalesce(s.collected_at, d.raw_day) AS collected_at,
       coalesce(d.price_eur, s.price_eur) AS price_eur,
       CASE WHEN d.price_eur IS NULL THEN s.price_pre_tax_eur END AS price_pre_tax_eur,
       coalesce(s.is_available, true) AS is_available
FROM station_prices s
FULL JOIN day_prices d ON d.external_id = s.external_id AND d.raw_day = s.collected_at
