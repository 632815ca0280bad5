SELECT *, row_number() OVER (ORDER BY batch_no, group_no) AS place
FROM induce_groups
WHERE canonical <> '' AND len(panels) > 0
