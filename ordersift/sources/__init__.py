"""Readers and writers for CSV files, archived file bodies, notifications and Parquet datasets."""
