SELECT * FROM price_cells
