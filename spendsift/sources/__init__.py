"""Readers and writers for raw exports, taxonomy documents, the warehouse and the model cache."""
