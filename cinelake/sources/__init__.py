"""Readers and writers: delivered CSV files and the zoned Parquet lake."""
