SELECT
    raw_file,
    row_seq,
    list_reduce(
        [coalesce(designation, '')]
            || (SELECT coalesce(list(regex ORDER BY seq_no), []) FROM clause_patterns),
        lambda rest, clause: regexp_replace(rest, clause, ' ', 'gi')
    )
        .replace('*', ' ')
        .regexp_replace('[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')
        .regexp_replace(' ([,;.:-]) ?', '\1 ', 'g')
        .trim(' ,;.:-') AS bare_text
FROM purchase_lines
