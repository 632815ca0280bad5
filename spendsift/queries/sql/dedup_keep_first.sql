SELECT raw_file, row_seq, row_hash, outcome FROM _lines WHERE is_valid
