SELECT *, chunk AS source_file FROM _classified_lines WHERE delivery = 1 AND outcome = 'kept'
