-- uses: filled_cells
SELECT table_name, column_name, n_rows - n_filled AS n_null, 100 * (n_rows - n_filled) / n_rows AS null_pct
FROM filled_cells
WHERE n_filled < n_rows
