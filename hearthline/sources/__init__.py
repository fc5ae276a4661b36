"""Readers and writers for CSV files, Parquet directories, named tables and keyed tables."""
