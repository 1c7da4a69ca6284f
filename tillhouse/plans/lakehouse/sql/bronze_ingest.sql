SELECT * EXCLUDE (archivo) FROM ($csv_sale_lines)
