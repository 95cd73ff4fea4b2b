"""Readers and writers for Parquet tables, CSV files, site deliveries and relational databases."""
