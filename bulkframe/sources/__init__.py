"""Data sources and sinks: Parquet tables, COPY CSV files, databases and JSON results."""
