"""Readers for Parquet extracts, paginated feeds, CSV files and stored JSON objects."""
