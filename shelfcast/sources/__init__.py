"""Data sources and sinks: CSV files, Parquet tables and stored results."""
