"""Readers and writers: Parquet tables, CSV files, the warehouse and SQL databases."""
