"""Sinks that write results to Parquet tables or a SQL database."""
