"""Preprocess web pages and documents into training data for language models.

Operators take and return DataFrames. Those that add columns preserve all input rows, including
duplicates, and all input columns; an existing column with the same name as an output column is
overwritten. Nothing else in the library depends on this package.
"""
