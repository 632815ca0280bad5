SELECT raw_file, row_seq, designation_clean, token_count FROM _lines
