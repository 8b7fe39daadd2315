"""Readers and writers for Parquet folders, tables with atomic commits, and SQL databases."""
