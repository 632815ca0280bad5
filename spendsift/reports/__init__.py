"""Aggregate reports on data quality, panel distribution and taxonomy coverage."""
