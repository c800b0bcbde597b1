"""Readers for staged Parquet tables, raw JSON Lines directories and archived source files."""
