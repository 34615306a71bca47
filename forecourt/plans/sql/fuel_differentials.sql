SELECT base.brand, collected_at AS price_date,
       count(*) FILTER (other.category = 'g98') AS n_g98,
       count(*) FILTER (other.category = 'diesel') AS n_diesel,
       (round(avg(other.mills - base.mills) FILTER (other.category = 'g98')) / 1000)::DECIMAL(11, 3)
           AS g98_minus_g95,
       (round(avg(other.mills - base.mills) FILTER (other.category = 'diesel')) / 1000)::DECIMAL(11, 3)
           AS diesel_minus_g95
FROM station_prices base
JOIN station_prices other USING (station_id, collected_at)
WHERE base.category = 'g95' AND other.category IN ('g98', 'diesel')
GROUP BY ALL
