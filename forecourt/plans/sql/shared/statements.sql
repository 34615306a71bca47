SELECT raw_day, file_name, country, category, week,
       arg_max(price_per_litre, (row_no, col_no)) FILTER (price_kind = 'with_tax') AS price_eur,
       arg_max(price_per_litre, (row_no, col_no)) FILTER (price_kind = 'wo_tax')
           AS price_pre_tax_eur,
       count(*) AS n_cells
FROM price_cells
GROUP BY ALL
