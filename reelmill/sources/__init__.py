"""Readers for the Parquet source tables and for delivered JSON and CSV files."""
