SELECT * EXCLUDE (n_cells) FROM statements
