SELECT raw_file, row_seq, panel_clean, rule_priority, panel_canonical, COLUMNS('^category_l')
FROM _classified_lines
WHERE delivery = 1
