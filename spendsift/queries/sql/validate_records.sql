SELECT
    raw_file, row_seq, id, designation_clean, panel_clean, is_valid,
    if(is_valid, NULL, concat_ws(
        ', ',
        if(missing_id, 'missing_id', NULL),
        if(designation_clean IS NULL, 'null_designation', NULL),
        if(panel_clean IS NULL, 'null_panel', NULL)
    )) AS rejected_reasons
FROM _lines
