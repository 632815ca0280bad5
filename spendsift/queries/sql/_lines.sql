-- The cleaned records of the first delivery.
SELECT * FROM _cleaned_lines WHERE delivery = 1
