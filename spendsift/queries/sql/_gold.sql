SELECT * FROM _silver WHERE panel_clean IS NOT NULL AND token_count <= 300
