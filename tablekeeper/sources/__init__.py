"""Readers and writers for Parquet tables, databases, delimited extracts and spreadsheets."""
