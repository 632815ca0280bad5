SELECT raw_file, row_seq, panel_clean FROM _lines
