SELECT raw_file, row_seq, lowered, folded, stripped, base_text
FROM purchase_lines
LEFT JOIN _base_texts ON text = designation
