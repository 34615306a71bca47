WITH loaded AS (
    SELECT country || ':' || category AS external_id, week AS collected_at,
           price_eur, price_pre_tax_eur
    FROM current_statements
)
SELECT * FROM loaded
UNION ALL
SELECT b.external_id, week, b.price_eur, b.price_pre_tax_eur
FROM bulletin_prices b
ANTI JOIN loaded l ON l.external_id = b.external_id AND l.collected_at = b.week
