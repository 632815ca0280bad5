SELECT
    doc_name, array_to_string(names, ' > ') AS path, len(names)::INTEGER AS depth, in_tree, in_rules
FROM _nodes
