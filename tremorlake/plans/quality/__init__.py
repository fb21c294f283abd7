"""Data quality checks on the raw source data and the loaded tables."""
