SELECT
    array_to_string(levels[:known_depth], ' > ') AS parent_path,
    levels[known_depth + 1] AS new_name,
    (known_depth + 1)::INTEGER AS depth,
    count(*) AS reply_count,
    count(DISTINCT panel) AS panel_count,
    min(panel) AS example_panel
FROM _placed_results AS results
WHERE known_depth < results.depth
GROUP BY ALL
