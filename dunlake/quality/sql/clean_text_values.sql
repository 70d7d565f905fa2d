SELECT table_name, column_name, raw_value, clean_value, copies AS nb_rows
FROM clean_cells WHERE raw_value IS DISTINCT FROM clean_value
