SELECT panel, rest AS stripped_text
FROM _bare_panels
JOIN _without_leading ON text = base_text
WHERE panel IN (SELECT panel FROM purchase_lines)
