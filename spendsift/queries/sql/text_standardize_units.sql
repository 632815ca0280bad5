SELECT raw_file, row_seq, units_text FROM purchase_lines LEFT JOIN _with_units ON text = designation
