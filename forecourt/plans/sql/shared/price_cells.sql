SELECT DISTINCT raw_day, file_name,
       CASE sheet WHEN 'Prices with taxes' THEN 'with_tax' ELSE 'wo_tax' END AS price_kind,
       cell.row_no, cell.col_no,
       header.text_value[:2] AS country,
       CASE WHEN header.text_value LIKE '%euro95' THEN 'g95' ELSE 'diesel' END AS category,
       label.date_value AS week,
       (try_cast(round_even(cell.number_value, 0) AS DECIMAL(10, 0)) * 0.001)::DECIMAL(10, 3)
           AS price_per_litre
FROM bulletin_cells cell
JOIN bulletin_cells header USING (raw_day, file_name, sheet)
JOIN bulletin_cells label USING (raw_day, file_name, sheet)
WHERE sheet IN ('Prices with taxes', 'Prices wo taxes')
  AND header.row_no = 0 AND header.col_no = cell.col_no
  AND regexp_full_match(header.text_value, '[A-Z]{2}_price_(with|wo)_tax_(euro95|diesel)')
  AND label.col_no = 0 AND label.row_no = cell.row_no AND cell.row_no >= 3
  AND week IS NOT NULL AND price_per_litre IS NOT NULL
