WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY collected_at)
              - row_number() OVER (
                    PARTITION BY product_id, price_eur, price_pre_tax_eur ORDER BY collected_at
                ) AS island
    FROM price_snapshots
)
SELECT product_id, min(collected_at) AS valid_from, max(collected_at) AS last_seen,
       lead(min(collected_at)) OVER (PARTITION BY product_id ORDER BY min(collected_at)) AS valid_to,
       price_eur, price_pre_tax_eur, count(*) AS n_snapshots
FROM numbered
GROUP BY product_id, price_eur, price_pre_tax_eur, island
