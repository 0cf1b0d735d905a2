"""Data sources and sinks: Parquet tables, landed JSON and the price service."""
