SELECT DISTINCT panel_clean, panel_canonical, COLUMNS('^category_l') FROM enrich_gold
