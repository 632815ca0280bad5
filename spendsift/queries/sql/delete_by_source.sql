SELECT row_hash, raw_file, row_seq, source_file, id, panel_canonical
FROM _silver
WHERE raw_file NOT IN (SELECT raw_file FROM later_lines)
