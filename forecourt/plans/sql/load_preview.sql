WITH stored AS (
    SELECT external_id, collected_at AS raw_day, category, price_eur
    FROM station_prices
    WHERE collected_at IN (SELECT raw_day FROM station_records)
)
SELECT raw_day, category,
       count(*) FILTER (s.price_eur IS NULL) AS n_insert,
       count(*) FILTER (d.price_eur <> s.price_eur) AS n_update,
       count(*) FILTER (d.price_eur = s.price_eur) AS n_same,
       count(*) FILTER (d.price_eur IS NULL) AS n_kept
FROM day_prices d
FULL JOIN stored s USING (external_id, raw_day, category)
GROUP BY ALL
