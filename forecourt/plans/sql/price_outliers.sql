WITH centred AS (
    SELECT *, quantile_disc(price_eur, 0.5) OVER market AS median_eur
    FROM station_prices
    WINDOW market AS (PARTITION BY province, category, collected_at)
    QUALIFY count(*) OVER market >= 3
)
SELECT product_id, collected_at, province, category, price_eur, median_eur,
       quantile_disc(abs(price_eur - median_eur), 0.5)
           OVER (PARTITION BY province, category, collected_at) AS mad_eur
FROM centred
QUALIFY abs(price_eur - median_eur) > greatest(6 * mad_eur, 0.200)
