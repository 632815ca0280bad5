"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

`sources.tables` lists the directory's tables. Queries that write output use a new warehouse in
the scratch area, so they never modify existing data.
"""
